"""What sales to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.reports import monthly_sales_by_state
from marketlens.session import stored
from marketlens.sources.tables import Tables

FORECAST_MONTHS = 3
# A state's part of the total is taken from so many of the latest months.
SHARE_MONTHS = 12


def sales_forecast_by_state(t: Tables, cutoff: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """Expected sales per customer state in the three months from ``cutoff`` on.

    Only months before that of ``cutoff`` are learned from, and each state with a
    row among them gets a forecast: the straight line through the monthly totals of
    all states, extended, times the state's part of the last twelve months. One line
    for all states and a whole year for the parts keep small states from swinging.
    Months without sales count as 0, and no forecast is negative.
    """
    first = cutoff.year * 12 + cutoff.month - 1
    # Months are counted from the first forecast one, which is 0.
    place = F.year("month") * 12 + F.month("month") - 1 - first
    sales = monthly_sales_by_state(t, sort=False).select("customer_state", place.alias("place"), F.coalesce("total_sales", F.lit(0.0)).alias("sales"))
    sales = stored(sales.filter("place < 0"), "monthly-sales")
    recent = F.sum(F.when(F.col("place") >= -SHARE_MONTHS, F.col("sales")).otherwise(0.0))

    past = sales.agg(F.min("place").alias("start"), F.sum("sales").alias("total"), F.sum(F.col("place") * F.col("sales")).alias("moment"), recent.alias("recent")).first()
    months, total = -(past.start or -1), past.total or 0.0
    # Least squares over the places -months to -1; a month without sales adds nothing to the sums.
    middle = -(months + 1) / 2
    slope = ((past.moment or 0.0) - middle * total) * 12 / (months * (months**2 - 1)) if months > 1 else 0.0
    expected = [
        F.struct(
            F.lit(dt.date((first + ahead) // 12, (first + ahead) % 12 + 1, 1)).alias("month"),
            F.lit(max(0.0, total / months + slope * (ahead - middle))).alias("total"),
        )
        for ahead in range(FORECAST_MONTHS)
    ]
    part = F.greatest(F.col("recent"), F.lit(0.0)) / past.recent if past.recent and past.recent > 0 else F.lit(0.0)
    states = sales.groupBy("customer_state").agg(recent.alias("recent"))
    return states.select("customer_state", part.alias("part"), F.inline(F.array(*expected))).select(
        "month", "customer_state", (F.col("total") * F.col("part")).alias("expected_sales")
    )
