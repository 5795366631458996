"""Exact medians of many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_UNITS = 4096


def doubled_medians(df: DataFrame, group: str, value: str, times: str | None = None) -> DataFrame:
    """``group, doubled_median``: twice the median of the whole numbers in ``value``.

    The median is the middle value in ascending order, or the mean of the two
    middle ones; doubled, it is a whole number as well. Equal values are counted
    first. The counts are summed over wide bins to find the one or two that hold
    the middle, and only the values in these are put in order, so no task sorts a
    whole group. NULL values are left out. A row counts as often as the whole
    number in ``times`` says, or once.
    """
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, F.col(value).cast("long").alias("_value"))
        .agg(F.sum(times or F.lit(1)).alias("_rows"))
        .withColumn("_bin", F.floor(F.col("_value") / BIN_UNITS))
    )
    whole = Window.partitionBy(group)
    upwards = whole.orderBy("_bin")
    bins = (
        counts.groupBy(group, "_bin")
        .agg(F.sum("_rows").alias("_rows"))
        .select(group, "_bin", F.sum("_rows").over(upwards).alias("_last"), "_rows", F.sum("_rows").over(whole).alias("_all"))
        .withColumn("_before", F.col("_last") - F.col("_rows"))
    )
    # Places of the two middle values, counted from 1; the same if their number is odd.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = bins.filter((F.col("_last") >= low) & (F.col("_before") < high)).select(group, "_bin", "_before", "_all")
    last = F.col("_before") + F.sum("_rows").over(Window.partitionBy(group, "_bin").orderBy("_value"))
    placed = counts.join(middle, [group, "_bin"]).withColumn("_last", last)
    first = F.col("_last") - F.col("_rows")
    middles = ((first < low) & (F.col("_last") >= low)).cast("long") + ((first < high) & (F.col("_last") >= high)).cast("long")
    return placed.groupBy(group).agg(F.sum(middles * F.col("_value")).alias("doubled_median"))
