"""Near copies found along chosen paths of minwise tokens.

Every text has the same number of minwise tokens: two texts agree in each of them
with a chance equal to the Jaccard similarity of their shingle sets. A tree starts
with all texts in one node. A node chooses one of the token places at random, now
and then a second one, and each text moves on to the child for its token there, so
texts at the wanted similarity meet in one child on average. Small nodes are
compared exhaustively by all their tokens, larger ones branch on. Independent
trees are repeated until a pair is missed with the wanted chance only.

Texts that may be alike are then confirmed on their full sets (see :mod:`linking`).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketlens.llm.common import filled_id, restored_id, stored
from marketlens.llm.linking import Likeness, linked_components, text_slices
from marketlens.llm.shingles import shingle_sets

ALIKE = Likeness(words=4, similarity=(4, 5))
TOKENS = 64
# Of 64 tokens, two texts at a similarity of 0.8 share 51 on average, and fewer
# than 32 with a chance of 2e-8.
SHARED_TOKENS = 32
SECOND_CHOICE = 4  # one node in so many chooses two places
SMALL_NODE = 1024
BLOCK_TEXTS = 2048
MISSED = 1e-6  # chance to miss a pair at 0.8 that is told apart from others three levels deep
LEVELS = 3

_FLIPS, _FACTORS = np.random.default_rng(17).integers(0, 1 << 63, (2, TOKENS), dtype=np.uint64)
_FACTORS = _FACTORS * np.uint64(2) + np.uint64(1)


def needed_trees(similarity: float, levels: int, missed: float) -> int:
    """How many trees bring a pair together ``levels`` deep in at least one, but for a chance ``missed``."""
    apart = 0.0
    for _ in range(levels):
        lost = 1 - similarity + similarity * apart
        apart = lost * (1 - 1 / SECOND_CHOICE) + lost * lost / SECOND_CHOICE
    return math.ceil(math.log(missed) / math.log(apart))


def minwise_tokens(values: np.ndarray) -> np.ndarray:
    """The low halves of the least values of a set under each of ``TOKENS`` orders."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 1024):
        least = np.minimum(least, ((values[at : at + 1024, None] ^ _FLIPS) * _FACTORS).min(axis=0))
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def _described(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id, n_shingles, set_id, tokens``; equal sets have equal ``set_id``."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"].tolist(), like.words)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "tokens": [minwise_tokens(s) if len(s) else None for s in sets],
                    }
                )

    described = docs.select(filled_id("doc_id"), "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_id binary, tokens array<int>"
    )
    return described.withColumn("doc_id", restored_id("doc_id"))


def _branched(texts: DataFrame) -> DataFrame:
    """``node, doc_id``: the children of each text's ``node``, from its ``tokens``."""
    # All texts of a node make the same choice.
    first = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS)).cast("int")
    second = F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS)).cast("int")
    twice = (F.pmod(F.xxhash64("node", F.lit(3)), F.lit(SECOND_CHOICE)) == 0) & (first != second)

    def child(place: Column) -> Column:
        return F.xxhash64("node", place, F.get("tokens", place))

    return texts.select(F.explode(F.when(twice, F.array(child(first), child(second))).otherwise(F.array(child(first)))).alias("node"), "doc_id")


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).sum(axis=-1)


@F.pandas_udf(BooleanType())
def _may_be_alike(tokens: pd.Series, others: pd.Series) -> pd.Series:
    if not len(tokens):
        return pd.Series([], dtype=bool)
    return pd.Series(_shared(np.stack(tokens), np.stack(others)) >= SHARED_TOKENS)


def _compared(members: DataFrame) -> DataFrame:
    """``leader, doc_id``: the texts of each ``node, block`` that may be alike, by the smallest id among them.

    Each text with ``stray`` is compared with every other text there. The rest is
    connected already, through the text ``first``.
    """

    def compare(held: list[pd.DataFrame]) -> list[tuple[int, int]]:
        ids, stray, first = (np.concatenate([h[c].to_numpy() for h in held]) for c in ("doc_id", "stray", "first"))
        tokens = np.stack([t for h in held for t in h["tokens"]])
        part = np.where(stray, np.arange(len(ids)) + 1, 0)
        for one in np.flatnonzero(stray):
            alike = _shared(tokens, tokens[one]) >= SHARED_TOKENS
            joined = np.unique(part[alike])
            if len(joined) > 1:
                part[np.isin(part, joined)] = joined[0]
        order = np.lexsort((ids, part))
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        sizes = np.diff([*starts, len(ids)])
        leaders = np.where(part[order[starts]] == 0, first[0], ids[order[starts]])
        wanted = np.repeat((sizes > 1) | (part[order[starts]] == 0), sizes) & stray[order]
        return list(zip(np.repeat(leaders, sizes)[wanted].tolist(), ids[order][wanted].tolist()))

    def compare_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, place = [], None
        for batch in batches:
            found = []
            keys = batch[["node", "block"]].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if held and tuple(keys[start]) != place:
                    found += compare(held)
                    held = []
                place = tuple(keys[start])
                held.append(batch.iloc[start:end])
            yield pd.DataFrame(found, columns=["leader", "doc_id"])
        if held:
            yield pd.DataFrame(compare(held), columns=["leader", "doc_id"])

    return members.repartition("node", "block").sortWithinPartitions("node", "block").mapInPandas(compare_nodes, "leader long, doc_id long")


def candidates(texts: DataFrame, trees: int, small_node: int = SMALL_NODE, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``leader, doc_id``: groups of the texts of ``doc_id, tokens`` that may be alike, each with its leader.

    Any two texts that met in a node and may be alike share a group. A node is
    small if at most ``small_node`` of its texts are unlike its first one; all
    others are connected through that one. So a group of near copies ends as soon
    as it is alone, whatever its size.
    """
    nodes = texts.select("doc_id", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long"))).alias("node"))
    columns = ["node", "block", "doc_id", "first", "stray", "tokens"]
    to_compare, alike = [], []
    while True:
        branched = _branched(nodes)
        sizes = branched.groupBy("node").agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("first")).filter("texts > 1")
        # Spark can split a node with many texts in a join with stored rows.
        met = stored(branched.join(stored(sizes, "node-sizes"), "node").join(texts, "doc_id"), "nodes")
        few = met.filter(F.col("texts") <= small_node).withColumns({"block": F.lit(0).cast("long"), "stray": F.lit(True)})
        to_compare.append(few.select(columns))

        many = met.filter(F.col("texts") > small_node)
        firsts = stored(many.filter("doc_id = first").select("node", F.col("tokens").alias("first_tokens")), "first-texts")
        if firsts.isEmpty():
            break
        many = stored(many.join(firsts, "node").withColumn("stray", ~_may_be_alike("tokens", "first_tokens")).drop("first_tokens"), "large-nodes")
        alike.append(many.filter("not stray").select(F.col("first").alias("leader"), "doc_id"))
        strays = stored(many.filter("stray").groupBy("node").agg(F.count(F.lit(1)).alias("strays")), "strays")

        ending = many.join(strays.filter(F.col("strays") <= small_node), "node")
        blocks = F.ceil(F.col("texts") / block_texts)
        own = F.array(F.pmod(F.xxhash64("doc_id"), blocks))
        everywhere = F.sequence(F.lit(0).cast("long"), blocks - 1)
        to_compare.append(ending.withColumn("block", F.explode(F.when(F.col("stray"), everywhere).otherwise(own))).select(columns))
        nodes = many.join(strays.filter(F.col("strays") > small_node), "node").select("doc_id", "tokens", "node")
    return reduce(DataFrame.union, alike, _compared(reduce(DataFrame.union, to_compare))).distinct()


def near_copies(docs: DataFrame, like: Likeness = ALIKE, missed: float = MISSED, small_node: int = SMALL_NODE) -> DataFrame:
    """Link documents that share four fifths of their four-word shingles; one of each linked group is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and A-Z count as a-z. A text of fewer words than
    a shingle has is one shingle; a null text or one without words has none and is
    linked with nothing, and neither is a row without an id, whose component is
    null and which is kept. Where an id is repeated, each row counts by its own
    text, and a link to one of them may count for the others.

    Returns per document ``doc_id, n_shingles, component_id`` (the smallest id
    that links lead to, its own included) and ``kept`` (whether that is its own).
    """
    described = stored(_described(docs, like), "token-sets")
    classes = (
        described.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("tokens", "doc_id").alias("tokens"), F.min("n_shingles").alias("n_shingles"))
    )
    classes = stored(classes, "classes")
    trees = needed_trees(like.similarity[0] / like.similarity[1], LEVELS, missed)
    groups = candidates(classes.select("doc_id", "tokens"), trees, small_node)
    meetings = groups.join(classes.select("doc_id", "n_shingles"), "doc_id").select("leader", "doc_id", "n_shingles")
    components = linked_components(stored(meetings, "meetings"), docs, like)

    by_class = classes.select("set_id", "doc_id").join(components.toDF("doc_id", "component"), "doc_id", "left")
    reached = by_class.select("set_id", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        described.select("doc_id", "n_shingles", "set_id")
        .join(reached, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
