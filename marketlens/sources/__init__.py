"""Table schemas and the ways tables enter the library."""
