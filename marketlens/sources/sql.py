"""Report SQL submitted as text over the registered tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from marketlens.sources.tables import Tables

# The order status count as report SQL text.
STATUS_COUNT_SQL = """
SELECT order_status, COUNT(*) AS status_count
FROM shop_orders
GROUP BY order_status
ORDER BY status_count DESC
"""


def run_sql(t: Tables, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Register the tables as views under their names and run ``text`` in Spark SQL.

    ``args`` binds named parameters (``:name`` markers) instead of string
    interpolation.
    """
    t.register_views()
    return t.spark.sql(text, args) if args else t.spark.sql(text)
