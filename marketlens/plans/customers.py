"""How customers come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import to_double
from marketlens.functions.time import elapsed_micros, month_start
from marketlens.operators.profile import values_at_ranks
from marketlens.session import stored
from marketlens.sources.tables import Tables

GRADES = 5


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month.

    Orders of any status with a customer and a purchase time count. One row per
    ``cohort_month`` and ``months_later`` in which a customer of the cohort bought;
    ``retention`` is the share of the cohort's customers. A customer is reduced to
    the calendar months of its purchases before the rows are shuffled, so even one
    with most of the orders is a short list.
    """
    months = (
        t.orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_purchase_timestamp")).alias("months"))
    )
    bought = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = bought.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort bought in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


def _grade(customers: DataFrame, value: Column, count: int) -> Column:
    """1 plus the whole part of ``GRADES`` times the share of customers with a smaller ``value``.

    Only the values where a new grade starts are looked up, so the customers are never ranked.
    """
    if not count:
        return F.lit(1)
    # A customer reaches the next grade with at least a fifth (two fifths, ...) of all below, rounded up.
    ranks = [(count * grade - 1) // GRADES for grade in range(1, GRADES)]
    limits = values_at_ranks(customers.select(value.cast("double").alias("x")), count, ranks)
    return sum(((value.cast("double") > limit).cast("int") for limit in limits), F.lit(1))


def customer_segments(t: Tables) -> DataFrame:
    """Grade customers from 1 to 5 by how recently, how often and for how much they bought.

    Orders of any status with a customer and a purchase time count; an order whose
    rows name several customers counts for each. ``spent`` is the summed price of
    their lines without freight. A grade rests on the share of customers with a
    strictly smaller value, so equal customers get equal grades. Repeated rows
    change nothing.
    """
    lines = t.items.groupBy("order_id", "order_item_id").agg(F.min("price").alias("price"))
    totals = lines.groupBy("order_id").agg(F.sum("price").alias("price"))
    bought = (
        t.orders.filter(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.max("order_purchase_timestamp").alias("bought"))
    )
    customers = stored(
        bought.join(totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("bought").alias("last_purchase"),
            F.count("order_id").alias("orders"),
            to_double(F.coalesce(F.sum("price"), F.lit(0))).alias("spent"),
        ),
        "customer-values",
    )
    count = customers.count()
    since = elapsed_micros("last_purchase", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    return customers.withColumns(
        {
            "recency_score": _grade(customers, since, count),
            "frequency_score": _grade(customers, F.col("orders"), count),
            "value_score": _grade(customers, F.col("spent"), count),
        }
    )
