"""Report queries, derived chart datasets and the export jobs."""
