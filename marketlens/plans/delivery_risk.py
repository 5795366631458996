"""How likely an order is to arrive after its estimated date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored
from marketlens.sources.tables import Tables

# So many orders at the average of the wider group are added to those of a group.
PRIOR_ORDERS = 50.0

_BOUGHT, _PROMISED, _ARRIVED = "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"


def _promised_days() -> Column:
    return F.datediff(F.col(_PROMISED).cast("date"), F.col(_BOUGHT).cast("date"))


def late_shares(t: Tables, states: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``days, state, risk``: smoothed late shares of the orders delivered before ``cutoff``.

    ``days`` is the time between purchase and estimate. A group with few orders
    stays close to the share of all orders with its ``days``, and that one to the
    overall share. A NULL state stands for all states, NULL days for all orders.
    """
    limit = F.lit(cutoff).cast("timestamp_ntz")
    past = t.orders.filter((F.col(_BOUGHT) < limit) & (F.col(_ARRIVED) < limit) & F.col(_PROMISED).isNotNull())
    late = (F.col(_ARRIVED) > F.col(_PROMISED)).cast("long")
    # Counted per customer first: the largest one is a few rows when it meets its address.
    counts = past.groupBy("customer_id", _promised_days().alias("days")).agg(F.count(F.lit(1)).alias("orders"), F.sum(late).alias("late"))
    groups = counts.join(states, "customer_id", "left").groupBy("days", "state").agg(F.sum("orders").alias("orders"), F.sum("late").alias("late"))
    groups = stored(groups, "late-counts")

    overall = groups.agg((F.sum("late") / F.sum("orders")).alias("risk")).filter("risk IS NOT NULL")
    prior = F.lit(PRIOR_ORDERS)
    by_days = groups.groupBy("days").agg(((F.sum("late") + prior * overall.scalar()) / (F.sum("orders") + prior)).alias("wider"))
    by_state = groups.filter("state IS NOT NULL").join(by_days, "days").withColumn("risk", (F.col("late") + prior * F.col("wider")) / (F.col("orders") + prior))
    everywhere = F.lit(None).cast("string")
    return stored(
        by_state.select("days", "state", "risk")
        .union(by_days.select("days", everywhere, "wider"))
        .union(overall.select(F.lit(None).cast("int"), everywhere, "risk")),
        "late-shares",
    )


def late_delivery_risk(t: Tables, cutoff: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Learn from past deliveries how likely an order is late, and score all newer orders.

    Orders bought and delivered before ``cutoff`` are learned from; every row
    bought from then on that has an estimate is scored, whatever its status.
    ``late_risk`` rests on the days between purchase and estimate and on the
    customer's state; it is NULL if there is nothing to learn from. Of a customer
    listed under several states the first by name counts.
    """
    state = F.upper(F.trim(F.col("customer_state")))
    states = stored(t.customers.groupBy("customer_id").agg(F.min(state).alias("state")), "customer-states")
    shares = late_shares(t, states, cutoff)
    newer = t.orders.filter((F.col(_BOUGHT) >= F.lit(cutoff).cast("timestamp_ntz")) & F.col(_PROMISED).isNotNull())
    scored = newer.select("order_id", "customer_id", _BOUGHT, _PROMISED, _promised_days().alias("days")).join(states, "customer_id", "left")
    by_state = shares.filter("state IS NOT NULL").withColumnRenamed("risk", "state_risk")
    by_days = shares.filter("state IS NULL AND days IS NOT NULL").select("days", F.col("risk").alias("days_risk"))
    overall = shares.filter("days IS NULL").select("risk").scalar()
    return (
        scored.join(by_state, ["days", "state"], "left")
        .join(by_days, "days", "left")
        .select("order_id", _BOUGHT, _PROMISED, F.coalesce("state_risk", "days_risk", overall).alias("late_risk"))
    )
