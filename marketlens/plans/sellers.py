"""When sellers sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables


def seller_idle_periods(t: Tables, min_days: int = 30) -> DataFrame:
    """Gaps of at least ``min_days`` between a seller's sales, the one since the last sale included.

    A sale day is the purchase day of an order, of any status, with a line of the
    seller. The gap after the last sale day ends with the latest purchase day of
    all orders; its ``next_sale_day`` is NULL. Sales are reduced to distinct days
    before a seller's days are put in order, so the largest seller has no more
    rows there than the calendar has days.
    """
    day = F.col("order_purchase_timestamp").cast("date")
    orders = t.orders.filter(day.isNotNull()).select("order_id", day.alias("day"))
    days = t.items.select("order_id", "seller_id").join(orders, "order_id").select("seller_id", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("seller_id").orderBy("day"))
    gaps = days.select("seller_id", F.col("day").alias("last_sale_day"), following.alias("next_sale_day"))
    latest = orders.agg(F.max("day")).scalar()
    idle = F.datediff(F.coalesce("next_sale_day", latest), F.col("last_sale_day"))
    return gaps.withColumn("idle_days", idle).filter(F.col("idle_days") >= min_days)


def seller_scorecard(t: Tables) -> DataFrame:
    """Sales of each seller, and the shares of its orders that were late or canceled.

    ``late_handover_share`` counts orders given to the carrier after the limit of
    one of the seller's lines, ``late_delivery_share`` those that arrived after
    their estimate, ``canceled_share`` those with the status ``canceled``. Each
    share is taken of the orders where it can be told and is NULL without any. Of an
    order with several differing rows one late or canceled row is enough; repeated
    lines count once.
    """
    lines = t.items.groupBy("order_id", "order_item_id").agg(
        F.min("seller_id").alias("seller_id"), F.min("price").alias("price"), F.min("shipping_limit_date").alias("limit")
    )
    sold = lines.groupBy("seller_id", "order_id").agg(F.sum("price").alias("sales"), F.min("limit").alias("limit"))
    orders = t.orders.groupBy("order_id").agg(
        F.max("order_delivered_carrier_date").alias("handed_over"),
        F.max(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        F.max(F.coalesce(F.col("order_status") == "canceled", F.lit(False))).alias("canceled"),
    )

    def share(condition):
        return F.avg(condition.cast("double"))

    return (
        sold.join(orders, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("sales").cast("double").alias("sales"),
            share(F.col("handed_over") > F.col("limit")).alias("late_handover_share"),
            share(F.col("late")).alias("late_delivery_share"),
            share(F.col("canceled")).alias("canceled_share"),
        )
    )
