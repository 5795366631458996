"""Shares of a total: percentages, major/minor splits and the long-tail roll-up.

The inputs are aggregated distributions (one row per category with a count),
so they are small. The totals they need are attached as scalar subqueries,
which Spark evaluates once and inlines, with no join against the rows; the
pie roll-up, which needs the total in several places, takes it from one
window over the distribution instead, so the whole roll-up is a single job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import member_line, none_text, percent_text, share_label


def _total(df: DataFrame, value: str) -> Column:
    return df.agg(F.sum(value)).scalar()


def percent_column(df: DataFrame, value: str) -> Column:
    """``value / total * 100`` as an unrounded DOUBLE, NULL when the total is 0."""
    return F.try_divide(F.col(value).cast("double"), _total(df, value).cast("double")) * F.lit(100.0)


def percent_of_total(df: DataFrame, value: str = "status_count") -> DataFrame:
    """Add ``percent``, each row's share of the column total."""
    return df.withColumn("percent", percent_column(df, value))


def threshold_split(
    df: DataFrame, value: str = "status_count", min_percent: float = 3.0
) -> DataFrame:
    """Add ``percent`` and ``is_major`` (``percent >= min_percent``, unrounded)."""
    out = percent_of_total(df, value)
    return out.withColumn("is_major", F.col("percent") >= F.lit(float(min_percent)))


def global_total(df: DataFrame, value: str = "status_count", name: str = "total_orders") -> DataFrame:
    """One row holding the sum of ``value``; 0 for an empty input."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name))


def ordered_concat(
    df: DataFrame, key: str = "order_status", value: str = "status_count", name: str = "statuses"
) -> DataFrame:
    """One row with ``'{key}: {value}'`` lines joined by newlines, largest value first.

    Ties go to the smaller key; a NULL key prints as ``None``. The input is one
    row per distinct key, already aggregated.
    """
    entry = F.struct(
        (-F.col(value)).alias("order"),
        F.col(key).alias("key"),
        F.concat(none_text(key), F.lit(": "), F.col(value).cast("string")).alias("line"),
    )
    lines = F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["line"])
    return df.agg(F.array_join(lines, "\n").alias(name))


def append_summary_row(
    df: DataFrame,
    key: str = "order_status",
    value: str = "status_count",
    min_percent: float = 3.0,
    summary_key: str = "Other",
) -> DataFrame:
    """Rows at or above ``min_percent`` of the total, plus one summary row for the rest.

    The summary row is added only when at least one row falls below; its
    ``is_other`` is true, so a real key equal to ``summary_key`` stays apart.
    """
    split = threshold_split(df, value, min_percent)
    major = split.filter("is_major").select(key, value, F.lit(False).alias("is_other"))
    minor = split.filter(~F.col("is_major")).agg(
        F.sum(value).cast("long").alias(value), F.count(F.lit(1)).alias("_members")
    )
    summary = minor.filter(F.col("_members") > 0).select(
        F.lit(summary_key).alias(key), F.col(value), F.lit(True).alias("is_other")
    )
    return major.unionByName(summary)


def long_tail_rollup(
    df: DataFrame,
    key: str = "order_status",
    value: str = "status_count",
    min_percent: float = 3.0,
    other: str = "Other",
) -> DataFrame:
    """Pie-chart slices: keys under ``min_percent`` of the total fold into one slice.

    Returns ``position, slice, is_other, value, percent, label``. Kept slices
    come first by value descending (ties by key), the folded slice last; it
    exists only when it has a member. Its label lists the members in the same
    order. Slice counts are small: at most ``100 / min_percent`` keys are
    kept, so numbering them with one ordered window is cheap.
    """
    # One row per key: an unpartitioned window over the distribution is small.
    total = F.sum(value).over(Window.partitionBy()).cast("double")
    shares = df.withColumn("_total", total).withColumn(
        "percent", F.try_divide(F.col(value).cast("double"), F.col("_total")) * F.lit(100.0)
    )
    kept = shares.filter(F.col("percent") >= F.lit(float(min_percent))).select(
        none_text(key).alias("slice"),
        F.lit(False).alias("is_other"),
        F.col(value).cast("long").alias("value"),
        F.col("percent"),
        share_label(key, value, "percent").alias("label"),
        F.col(key).alias("_key"),
    )
    members = shares.filter(F.col("percent") < F.lit(float(min_percent)))
    entry = F.struct(
        (-F.col(value)).alias("order"), F.col(key).alias("key"), member_line(key, value, "percent").alias("line")
    )
    folded = members.agg(
        F.count(F.lit(1)).alias("_members"),
        F.sum(value).cast("long").alias("value"),
        F.first("_total").alias("_total"),
        F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["line"]), "\n").alias("_lines"),
    )
    other_percent = F.try_divide(F.col("value").cast("double"), F.col("_total")) * F.lit(100.0)
    folded = (
        folded.filter(F.col("_members") > 0)
        .withColumn("percent", other_percent)
        .select(
            F.lit(other).alias("slice"),
            F.lit(True).alias("is_other"),
            "value",
            "percent",
            F.concat(
                share_label(F.lit(other), "value", "percent"), F.lit("\n---\n"), F.col("_lines")
            ).alias("label"),
            F.lit(None).cast(df.schema[key].dataType).alias("_key"),
        )
    )
    ordered = Window.orderBy(F.col("is_other").asc(), F.col("value").desc(), F.col("_key").asc_nulls_first())
    return (
        kept.unionByName(folded)
        .withColumn("position", F.row_number().over(ordered).cast("int"))
        .select("position", "slice", "is_other", "value", "percent", "label")
    )


def share_labels(df: DataFrame, key: str = "order_status", value: str = "status_count") -> DataFrame:
    """Add ``label``: ``{key}\\n{value} ({percent:.1f}%)`` per row."""
    return df.select(key, value, share_label(key, value, percent_column(df, value)).alias("label"))


__all__ = [
    "append_summary_row",
    "global_total",
    "long_tail_rollup",
    "ordered_concat",
    "percent_column",
    "percent_of_total",
    "percent_text",
    "share_labels",
    "threshold_split",
]
