"""Connected components of a graph of links, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One step that draws the neighbours ``b`` of each ``a`` to the least of them.

    Both ways, only neighbours larger than ``a`` are moved, which makes wide
    stars; else all neighbours are smaller than ``a`` and move together with it.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = links.join(least, "a")
    if both_ways:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.filter("a > b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every id has one link at most and no link leads on."""
    upwards = links.select(F.col("a").alias("id"), F.lit(1).alias("links"), F.lit(0).alias("target"))
    ends = upwards.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg((F.sum("links") + F.max("target")).alias("uses")).filter("uses > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id of ``links`` except the smallest of each component.

    ``links`` has two columns of ids; ``component`` is the smallest id that can
    be reached. The steps alternate until every id points straight at it, about
    as often as the logarithm of the longest chain.
    """
    links = links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.filter("a > b").distinct(), "links")
    while not _settled(links):
        links = stored(_point_to_least(_point_to_least(links, True), False), "links")
    return links.toDF("id", "component")
