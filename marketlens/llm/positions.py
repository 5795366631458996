"""Places of rows within sorted groups, found without bringing a group together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored

_PLACE_BITS = 33  # of monotonically_increasing_id, below the number of the partition


def with_positions(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position``, from 0 in the given order of each group, and ``group_rows``, its size.

    The columns of ``group`` hold no nulls; in those of ``order`` nulls come
    first, and rows equal in all of them keep any order. The rows are
    range-partitioned, so even a group with most of them, or most of them equal,
    is spread over many tasks; only its size in each partition is brought
    together. ``part`` is the number of a row's partition.
    """
    keys = [*group, *order, "_tie"]
    placed = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .drop("_tie")
    )
    placed = stored(placed, "placed").withColumn("part", F.shiftright("_place", _PLACE_BITS))
    sizes = placed.groupBy("part", *group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "part",
        *group,
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_rows").over(whole).alias("group_rows"),
    )
    joined = placed.join(offsets, ["part", *group])
    return joined.select(*df.columns, (F.col("_place") + F.col("_offset")).alias("position"), "group_rows", "part")


def running_xor(placed: DataFrame, group: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` (longs) by the XOR of its values up to the row's ``position``.

    ``placed`` comes from :func:`with_positions`; here too only one row per group
    and partition is brought together.
    """
    keys = ["part", *group]
    totals = placed.groupBy(*keys).agg(*(F.bit_xor(v).alias(f"_before_{v}") for v in values))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, *(F.coalesce(F.bit_xor(f"_before_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values))
    so_far = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.withColumns({v: F.bit_xor(v).over(so_far) for v in values}).join(before, keys)
    return joined.select(*(F.col(c).bitwiseXOR(F.col(f"_before_{c}")).alias(c) if c in values else c for c in placed.columns))
