"""Marketplace order analytics on Spark.

Reports on sales, delivery times, shipping costs, cancellations and payments
over raw marketplace extracts (orders, order lines, payments, customers,
products, sellers and a category-name lookup), plus the chart-ready datasets
built from them and the jobs that export them.

Subpackages:

* ``sources``   -- declared table schemas, validated reads, SQL text, JDBC.
* ``functions`` -- column expressions (months, elapsed time, exact rounding, labels).
* ``operators`` -- reusable DataFrame operators (shares, histograms, ranking,
  column profiles, colour scales, skew-aware joins).
* ``plans``     -- the report queries and the export jobs built from them.
"""

from marketlens.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
