"""What was charged for orders and what was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import to_double
from marketlens.sources.tables import Tables


def order_payment_reconciliation(t: Tables) -> DataFrame:
    """Compare what each order's lines cost, freight included, with what was paid for it.

    One row per order id found in the orders, lines or payments, whatever the
    status. Lines that repeat a line number of their order are one line, payments
    that repeat a payment number one payment. ``charged`` and ``paid`` are NULL
    where nothing was listed or an amount is missing; ``difference`` is negative
    if too little was paid.

    The three tables are stacked and summed per order id rather than joined, so
    an id that fills one of them is reduced before it moves.
    """
    none = F.lit(None)
    orders = t.orders.select("order_id", F.lit(True).alias("listed"), none.alias("charge"), none.alias("payment"))
    lines = (
        t.items.groupBy("order_id", "order_item_id")
        .agg(F.min("price").alias("price"), F.min("freight_value").alias("freight"))
        .select("order_id", F.lit(False).alias("listed"), F.struct((F.col("price") + F.col("freight")).alias("amount")).alias("charge"), none.alias("payment"))
    )
    payments = (
        t.payments.groupBy("order_id", "payment_sequential")
        .agg(F.min("payment_value").alias("amount"))
        .select("order_id", F.lit(False).alias("listed"), none.alias("charge"), F.struct("amount").alias("payment"))
    )

    def total(entry: str):
        complete = (F.count(entry) > 0) & (F.count(entry) == F.count(f"{entry}.amount"))
        return F.when(complete, F.sum(f"{entry}.amount"))

    return (
        orders.union(lines)
        .union(payments)
        .groupBy("order_id")
        .agg(
            F.max("listed").alias("order_listed"),
            F.count("charge").alias("line_count"),
            F.count("payment").alias("payment_count"),
            total("charge").alias("charged"),
            total("payment").alias("paid"),
        )
        .withColumn("difference", to_double(F.col("paid") - F.col("charged")))
        .withColumns({"charged": to_double("charged"), "paid": to_double("paid")})
    )
