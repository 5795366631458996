"""Ranking within periods and animation frames of a time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import month_label


def rank_within_period(
    df: DataFrame,
    period: str = "month",
    entity: str = "customer_state",
    value: str = "total_sales",
    name: str = "rank_in_period",
) -> DataFrame:
    """Add a 1-based rank of each entity within its period, largest value first.

    NULL values rank first; ties go to the smaller entity, NULL first, so
    ranks are 1..n without gaps or repeats. The window is partitioned by the
    period, so each task ranks only whole periods.
    """
    w = Window.partitionBy(period).orderBy(F.col(value).desc_nulls_first(), F.col(entity).asc_nulls_first())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def time_frames(
    df: DataFrame,
    period: str = "month",
    entity: str = "customer_state",
    value: str = "total_sales",
    keep_period: bool = False,
) -> DataFrame:
    """One ranked frame per month: ``frame`` (``yyyy-MM``), entity, value, ``rank_in_frame``.

    Entity-month pairs without rows are not filled in.
    """
    ranked = rank_within_period(df, period, entity, value, "rank_in_frame")
    cols = [month_label(period).alias("frame"), entity, value, "rank_in_frame"]
    if keep_period:
        cols.append(period)
    return ranked.select(*cols)


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def month_range_filter(
    df: DataFrame,
    first_month: str | dt.date = "2022-01-01",
    last_month: str | dt.date = "2022-12-01",
    period: str = "month",
) -> DataFrame:
    """Rows whose ``period`` lies in ``[first_month, last_month]``; NULL is never in range.

    On data partitioned by month the bounds prune whole partitions.
    """
    lo, hi = _as_date(first_month), _as_date(last_month)
    return df.filter(F.col(period).between(F.lit(lo), F.lit(hi)))
