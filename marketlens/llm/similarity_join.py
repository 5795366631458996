"""Documents linked by the Jaccard similarity of their five-word shingles.

Texts with equal shingle sets are one class. Classes meet where they agree on
one of many short sketches of their sets; two sets at the wanted similarity miss
each other with a chance below one in ten million. Classes that meet are brought
together around the smallest id among them and compared there (see
:mod:`linking`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import filled_id, restored_id, stored
from marketlens.llm.linking import BLOCK_SETS, Likeness, linked_components, text_slices
from marketlens.llm.shingles import mix, shingle_sets

# Two sets share a sketch of three minima with the cube of their similarity:
# at 0.75, all 32 sketches differ with a chance of 2.4e-8.
SKETCHES, MINIMA = 32, 3

_FLIPS, _FACTORS = np.random.default_rng(5).integers(0, 1 << 63, (2, SKETCHES * MINIMA), dtype=np.uint64)
_FACTORS = _FACTORS * np.uint64(2) + np.uint64(1)


def set_sketches(values: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes of a set, each of the minima under ``MINIMA`` orders."""
    minima = np.full(len(_FLIPS), np.iinfo(np.uint64).max)
    for at in range(0, len(values), 1024):
        part = (values[at : at + 1024, None] ^ _FLIPS) * _FACTORS
        minima = np.minimum(minima, part.min(axis=0))
    grouped = mix(minima).reshape(SKETCHES, MINIMA)
    numbers = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    return mix(grouped.sum(axis=1) ^ (numbers * np.uint64(0xD6E8FEB86659FD93))).view(np.int64)


def _described(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketches``; equal sets have equal ``set_id``."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part["text"].tolist())
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "sketches": [set_sketches(s) if len(s) else None for s in sets],
                    }
                )

    schema = "doc_id long, n_shingles long, set_id binary, sketches array<long>"
    described = docs.select(filled_id("doc_id"), "text").mapInPandas(describe, schema)
    return described.withColumn("doc_id", restored_id("doc_id"))


def _meetings(classes: DataFrame) -> DataFrame:
    """``leader, doc_id, n_shingles``: the documents that share a sketch with others, by the smallest id there."""
    sketches = classes.select("doc_id", "n_shingles", F.explode("sketches").alias("sketch"))
    leaders = sketches.groupBy("sketch").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Spark can split a frequent sketch in a join with stored rows.
    leaders = stored(leaders.select("sketch", "leader"), "leaders")
    return sketches.join(leaders, "sketch").select("leader", "doc_id", "n_shingles").distinct()


def near_duplicates(docs: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Link documents that share three quarters of their shingles, and find who is reachable.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer than five words is one shingle; a null text or one without words has
    none and is linked with nothing, and neither is a row without an id, whose
    component is null. Rows with the same id are linked. Returns per document ``doc_id, n_shingles,
    component_id``, the smallest id that links lead to, its own included.
    """
    described = stored(_described(docs), "shingle-sets")
    classes = (
        described.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("class_id"),
            F.min_by("sketches", "doc_id").alias("sketches"),
            F.min("n_shingles").alias("n_shingles"),
        )
    )
    classes = stored(classes, "classes")
    meetings = stored(_meetings(classes.withColumnRenamed("class_id", "doc_id")), "meetings")
    components = linked_components(meetings, docs, Likeness(), block_sets)

    by_class = classes.select("set_id", "class_id").join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
    reached = by_class.select("set_id", F.coalesce("component", "class_id").alias("component_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(reached, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each linked group, all columns kept.

    Rows without an id all stay.
    """
    dropped = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
