"""Approximate nearest neighbours by cosine along shifted Hilbert curves.

Vectors are projected onto a few random directions and placed in a randomly
shifted cube; their position on the cube's Hilbert curve is the sort key. Spark
range-partitions the vectors by key, once per ordering, so close vectors tend to
share a block or sit in neighbouring ones. Each query is compared with the
blocks around its own key, and the hits of all orderings are merged and ranked
by the exact cosine of the original vectors.

Equal vectors are handled once: a group keeps the smallest ids that an answer
can need, so a vector repeated millions of times is one row of the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from marketlens.llm.common import stored
from marketlens.llm.hilbert import hilbert_positions

ORDERINGS = 8
DIMENSIONS = 8
BITS = 5
BLOCK_ROWS = 2048
# Part of each ordering that a query is compared with. On vectors without any
# structure, eight orderings with a fifth each find over 95 % of the true
# neighbours; a smaller share costs recall at any table size.
WINDOW_SHARE = 0.2
# A task compares a block with about so many queries at a time, however many the
# table has, and holds the scores of one slice of them.
GROUP_QUERIES = 4096
SLICE_QUERIES = 256
SEED = 20


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that have a direction.

    Null vectors, those with null, infinite or NaN components and zero vectors
    are left out, and so are rows without an id. Of rows with the same id the
    smallest vector counts. Components keep their stored precision.
    """
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    single = vectors.schema["embedding"].dataType == ArrayType(FloatType(), vectors.schema["embedding"].dataType.containsNull)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"))
    usable = usable.filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(np.float64)


def _curve_keys(ordering: int, unit: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng([SEED, ordering])
    width = unit.shape[1]
    dims = min(DIMENSIONS, width)
    axes = np.linalg.qr(rng.normal(size=(width, dims)))[0]
    shift = rng.random(dims)
    # A logistic curve close to the normal distribution fills the cube evenly.
    even = 1 / (1 + np.exp(-1.702 * math.sqrt(width) * (unit @ axes)))
    return hilbert_positions(((even + shift) / 2 * 2**BITS).astype(np.int64), BITS)


def _ordered(groups: DataFrame, orderings: int, blocks: int) -> DataFrame:
    """Every vector once per ordering, in blocks of neighbouring keys."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            matrix = _matrix(batch["embedding"])
            unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for ordering in range(orderings):
                yield batch.assign(ordering=ordering, key=_curve_keys(ordering, unit))

    components = groups.schema["embedding"].dataType.simpleString()
    schema = f"group_id long, embedding {components}, asked boolean, ordering int, key long"
    return (
        groups.select("group_id", "embedding", "asked")
        .mapInPandas(keys, schema)
        .repartitionByRange(orderings * blocks, "ordering", "key", "group_id")
        .select("group_id", "embedding", "asked", F.spark_partition_id().alias("block"))
    )


def _meetings(rows: DataFrame, used: int, reach: int, parts: int) -> tuple[DataFrame, DataFrame]:
    """The queries that each block meets, dealt into ``parts``, and a copy of the block for each part."""
    queries = (
        rows.filter("asked")
        .select("group_id", "embedding", F.explode(F.expr(f"sequence(block - {reach}, block + {reach})")).alias("block"))
        .filter(F.col("block").between(0, used - 1))
        .dropDuplicates(["group_id", "block"])
        .withColumn("part", F.pmod(F.xxhash64("group_id"), F.lit(parts)).cast("int"))
    )
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    return queries, rows.select("group_id", "embedding", "block", part)


def _best_of_block(queries: pd.DataFrame, block: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` rows of ``block`` with the highest cosine for each query."""
    found = [pd.DataFrame({"query_group": [], "group_id": [], "score": []})]
    if not block.empty:
        # Ids ascend, so a stable sort gives ties to the smaller id.
        block = block.sort_values("group_id")
        ids, right = block["group_id"].to_numpy(), _matrix(block["embedding"])
        lengths = np.linalg.norm(right, axis=1)
        for at in range(0, len(queries), SLICE_QUERIES):
            some = queries.iloc[at : at + SLICE_QUERIES]
            left = _matrix(some["embedding"])
            scores = left @ right.T / (np.linalg.norm(left, axis=1)[:, None] * lengths)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            found.append(
                pd.DataFrame(
                    {
                        "query_group": np.repeat(some["group_id"].to_numpy(), best.shape[1]),
                        "group_id": ids[best].ravel(),
                        "score": np.take_along_axis(scores, best, axis=1).ravel(),
                    }
                )
            )
    return pd.concat(found[1:] or found)


def nearest_neighbours(
    vectors: DataFrame,
    query_every: int,
    k: int = 5,
    orderings: int = ORDERINGS,
    window_share: float = WINDOW_SHARE,
    block_rows: int = BLOCK_ROWS,
    group_queries: int = GROUP_QUERIES,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, nearest first.

    Queries are the rows of ``vectors`` (``vec_id`` unique, ``embedding``) whose
    id is divisible by ``query_every``; every other row is a candidate. Returns
    ``query_id, rank, vec_id, score`` with the cosine as score, ties to the
    smaller id. Rows without a direction (see :func:`valid_vectors`) take no
    part. A query with fewer than ``k`` candidates gets them all. Only vectors of
    the same length are compared; each length, usually one per model, is searched
    on its own.

    The queries that reach a block are dealt into parts of about
    ``group_queries``, each with its own copy of the block, so the memory of a
    task does not grow with the table.
    """
    usable = stored(valid_vectors(vectors).withColumn("length", F.size("embedding")), "vectors")
    lengths = sorted(row["length"] for row in usable.select("length").distinct().collect()) or [0]
    found = [
        _nearest_of_one_length(
            usable.filter(F.col("length") == n).drop("length"), query_every, k, orderings, window_share, block_rows, group_queries
        )
        for n in lengths
    ]
    return reduce(DataFrame.union, found)


def _nearest_of_one_length(
    usable: DataFrame, query_every: int, k: int, orderings: int, window_share: float, block_rows: int, group_queries: int
) -> DataFrame:
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    is_query = F.col("vec_id") % query_every == 0
    # The smallest k + 1 ids of equal vectors are all that any answer can name.
    groups = (
        usable.withColumn("place", F.row_number().over(by_id))
        .filter(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
        .withColumn("group_id", F.col("members")[0])
    )
    asked = usable.filter(is_query).groupBy("embedding").agg(F.lit(True).alias("asked"))
    groups = stored(
        groups.join(asked, "embedding", "left").withColumn("asked", F.coalesce("asked", F.lit(False))), "vector-groups"
    )
    blocks = groups.count() // block_rows + 1
    rows = stored(_ordered(groups, orderings, blocks), "vector-blocks")
    used = (rows.agg(F.max("block")).first()[0] or 0) + 1
    reach = math.ceil(window_share / 2 * used / orderings)
    # A block meets the queries of its window, and at the very most all of them.
    parts = math.ceil(window_share * groups.filter("asked").count() / group_queries) or 1
    asking, copies = _meetings(rows, used, reach, parts)

    def search(key: tuple, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _best_of_block(queries, block, 2 * (k + 1))

    hits = (
        asking.groupBy("block", "part")
        .cogroup(copies.groupBy("block", "part"))
        .applyInPandas(search, "query_group long, group_id long, score double")
        .groupBy("query_group", "group_id")
        .agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query_group").orderBy(F.desc("score"), "group_id")
    found = (
        hits.withColumn("place", F.row_number().over(nearest))
        .filter(F.col("place") <= k + 1)
        .join(groups.select("group_id", "members"), "group_id")
        .groupBy("query_group")
        .agg(
            F.flatten(
                F.collect_list(
                    F.transform("members", lambda m: F.struct((-F.col("score")).alias("far"), m.alias("vec_id")))
                )
            ).alias("found")
        )
    )
    queries = (
        usable.filter(is_query)
        .join(groups.select("embedding", F.col("group_id").alias("query_group")), "embedding")
        .select(F.col("vec_id").alias("query_id"), "query_group")
    )
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        queries.join(found, "query_group")
        .select("query_id", F.posexplode(F.slice(F.array_sort(others), 1, k)).alias("at", "hit"))
        .select(
            "query_id",
            (F.col("at") + 1).alias("rank"),
            F.col("hit.vec_id").alias("vec_id"),
            (-F.col("hit.far")).alias("score"),
        )
    )
