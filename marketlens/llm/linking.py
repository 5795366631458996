"""Exact links among documents that were brought together, for groups of any size.

The documents of a group stand around the smallest id among them. A signature tree
finds the similar ones (see :mod:`signature_tree`) and returns fewer links than
there are documents, so a group of near copies costs no more rows than it has.

A large group is split into blocks, each with the smallest id, to which near
copies link. Only what is not connected after that is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import likely_among, stored
from marketlens.llm.components import connected_components
from marketlens.llm.shingles import WORDS, shingle_sets
from marketlens.llm.signature_tree import SIMILARITY, similar_links

BLOCK_SETS = 1000
BLOCK_SHINGLES = 4_000_000
SLICE_CHARS = 1 << 20


@dataclass(frozen=True)
class Likeness:
    """Two texts are alike if their sets of runs of ``words`` words have this Jaccard similarity."""

    words: int = WORDS
    similarity: tuple[int, int] = SIMILARITY


def text_slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of ``batch`` in runs of about ``SLICE_CHARS``, to bound what is held at once."""
    run = np.cumsum([len(text or "") for text in batch["text"]], dtype=np.int64) // SLICE_CHARS
    for _, part in batch.groupby(run, sort=False):
        yield part


def _links(members: DataFrame, docs: DataFrame, like: Likeness) -> DataFrame:
    """Links ``a, b`` between similar documents of each ``place``.

    ``members`` has ``place`` (two ids), ``doc_id`` and ``part``, equal for
    documents that are connected already.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: list[pd.DataFrame]) -> list[tuple[int, int]]:
            ids, parts = (np.concatenate([r[c].to_numpy() for r in rows]) for c in ("doc_id", "part"))
            sets = shingle_sets([text for r in rows for text in r["text"]], like.words)
            known = parts if len(np.unique(parts)) < len(parts) else None
            return [(int(ids[i]), int(ids[j])) for i, j in similar_links(sets, known, like.similarity)]

        held, place = [], None
        for batch in batches:
            found = []
            keys = list(zip(batch["leader"], batch["block"], batch["other"]))
            starts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for first, last in zip(starts, starts[1:]):
                if first == last:
                    continue
                if keys[first] != place and held:
                    found += solve(held)
                    held = []
                place = keys[first]
                held.append(batch.iloc[first:last])
            yield pd.DataFrame(found, columns=["a", "b"])
        if held:
            yield pd.DataFrame(solve(held), columns=["a", "b"])

    places = ["leader", "block", "other"]
    texts = likely_among(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members.select("doc_id"))
    return (
        members.join(texts, "doc_id")
        .repartition(*places)
        .sortWithinPartitions(*places)
        .select(*places, "doc_id", "part", "text")
        .mapInPandas(link, "a long, b long")
    )


def linked_components(meetings: DataFrame, docs: DataFrame, like: Likeness, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``id, component`` of the documents linked by the likeness of their texts.

    ``meetings`` has ``leader, doc_id, n_shingles``: groups of documents to be
    compared with each other, named by their smallest id. Each group contains its
    leader. Ids that are the smallest of their component are left out.
    """
    # Stored, the few large groups are small enough to reach every task; rows of a
    # group then stay where they are until they have a block.
    needed = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES)
    large = stored(meetings.groupBy("leader").agg(F.ceil(needed).alias("blocks")).filter("blocks > 1"), "large-groups")

    spread = meetings.join(large, "leader", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # The leader is in every block.
    blocks = F.when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    within = spread.select("leader", "doc_id", F.explode(blocks).alias("block"), F.lit(0).alias("other"), F.col("doc_id").alias("part"))
    links = stored(_links(within, docs, like), "links")
    components = connected_components(links)

    if not large.isEmpty():
        parts = spread.filter("blocks > 1").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        parts = parts.withColumn("part", F.coalesce("component", "doc_id"))
        main = stored(parts.filter("doc_id = leader").select("leader", F.col("part").alias("main")), "main-parts")
        parts = stored(parts.join(main, "leader").withColumn("stray", F.col("part") != F.col("main")), "parts")
        strays = parts.filter("stray").groupBy("leader").agg(F.ceil(needed).alias("stray_blocks"))
        strays = stored(strays, "strays")
        across = parts.join(strays, "leader")
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        stray_block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("stray_blocks"))
        columns = ["leader", "doc_id", "block", "other", "part"]
        # Every block of members meets every block of strays.
        members = across.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stray_blocks") - 1)))
        met = across.filter("stray").withColumn("block", F.explode(every)).withColumn("other", stray_block)
        rest = _links(members.select(columns).union(met.select(columns)).distinct(), docs, like)
        return connected_components(links.union(components.toDF("a", "b")).union(rest))

    return components
