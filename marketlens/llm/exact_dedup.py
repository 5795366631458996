"""Exact duplicates, found through a minimal perfect hash over known digests.

The digests of earlier documents are kept in shards. Each shard is one row: a
minimal perfect hash that gives every known digest its own slot without gaps,
and the slots, which hold the full 32-byte digest, the id of the document that
stays and the number of copies so far. A new digest is looked up in its shard
and compared byte for byte with the slot it lands on: equal ones are repeats of
a known text, all others are new texts and form groups of their own.

Only distinct digests travel to the shards, counted beforehand where the rows
are, so a text that makes up a third of a table is a single row there.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import NO_ID, filled_id, likely_among, restored_id, stored

DIGESTS_PER_SHARD = 4096

INDEX_SCHEMA = "shard long, levels binary, bits binary, digests binary, keep_ids binary, sizes binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long, known boolean"


class PerfectHash:
    """A minimal perfect hash over distinct digests, as ``(n, 4)`` 64-bit words.

    Every level hashes the digests left over into twice as many bits. A digest
    alone on its bit is settled there; the rest go on to the next level. The
    slot of a digest is the number of settled bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels, self.bits = levels, bits
        self.ranks = np.cumsum(bits) - bits

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        levels, parts = [], []
        while len(words):
            size = 2 * len(words)
            at = cls._spread(words, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            parts.append(alone)
            words = words[~alone[at]]
        bits = np.concatenate(parts) if parts else np.zeros(0, bool)
        return cls(np.array(levels, np.int64), bits.astype(np.int64))

    @staticmethod
    def _spread(words: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = np.full(len(words), level + 1, np.uint64)
        for column in range(words.shape[1]):
            mixed = (mixed ^ words[:, column]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return (mixed % np.uint64(size)).astype(np.int64)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot each digest would have; -1 where it is certainly unknown."""
        found = np.full(len(words), -1, np.int64)
        open_, start = np.arange(len(words)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = start + self._spread(words[open_], level, size)
            settled = self.bits[at] == 1
            found[open_[settled]] = self.ranks[at[settled]]
            open_, start = open_[~settled], start + size
        return found


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of each text in UTF-8 with A-Z lower-cased.

    A null text counts as empty; a missing id is ``NO_ID``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [hashlib.sha256((x or "").encode().lower()).digest() for x in batch["text"]],
                }
            )

    return docs.select(filled_id("doc_id"), "text").mapInPandas(digest, "doc_id long, digest binary")


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest ``doc_id`` and the number of copies."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _shard(shards: int) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """Index the distinct digests of :func:`digest_groups`, one row per shard."""

    def index(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        words = _words(part["digest"])
        hashed = PerfectHash.build(words)
        order = np.argsort(hashed.slots(words))
        return pd.DataFrame(
            {
                "shard": [key[0]],
                "levels": [hashed.levels.tobytes()],
                "bits": [np.packbits(hashed.bits.astype(bool)).tobytes()],
                "digests": [words[order].tobytes()],
                "keep_ids": [part["keep_id"].to_numpy(np.int64)[order].tobytes()],
                "sizes": [part["group_size"].to_numpy(np.int64)[order].tobytes()],
            }
        )

    return groups.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(index, INDEX_SCHEMA)


def merge_into_index(index: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """Look new digest groups up in ``index`` and return all groups, old and new.

    Returns ``digest, keep_id, group_size, known``. A group of a known text is
    added to its slot, where the larger ``keep_id`` stays; a new text keeps its
    own group. ``known`` tells whether the text was in the index. ``shards``
    must be the number that the index was built with.
    """

    def merge(key: tuple, slots: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if slots.empty:
            return new[["digest", "keep_id", "group_size"]].assign(known=False)
        row = slots.iloc[0]
        levels = np.frombuffer(row["levels"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(levels.sum()))
        held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        keep = np.frombuffer(row["keep_ids"], np.int64).copy()
        sizes = np.frombuffer(row["sizes"], np.int64).copy()
        words = _words(new["digest"])
        slot = PerfectHash(levels, bits.astype(np.int64)).slots(words)
        repeat = (slot >= 0) & (held[slot] == words).all(axis=1)
        at = slot[repeat]
        keep[at] = np.maximum(keep[at], new["keep_id"].to_numpy(np.int64)[repeat])
        sizes[at] += new["group_size"].to_numpy(np.int64)[repeat]
        raw = held.tobytes()
        old = pd.DataFrame(
            {
                "digest": [raw[i : i + 32] for i in range(0, len(raw), 32)],
                "keep_id": keep,
                "group_size": sizes,
                "known": True,
            }
        )
        return pd.concat([old, new.loc[~repeat, ["digest", "keep_id", "group_size"]].assign(known=False)])

    new = groups.withColumn("shard", _shard(shards))
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(merge, GROUP_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` (unique) and ``text`` (null counts as empty);
    other columns are ignored. Returns one row per document: ``doc_id, keep_id,
    group_size, kept, text_sha256``. The largest ``doc_id`` of a group stays; a
    row without an id only where no copy has one. Repeated rows count as copies
    and are ``kept`` alike.

    The older half of the id range is indexed as history and the newer half is
    looked up in it, as each later load would be. Rows without an id count as
    history. An empty table gives an empty result.
    """
    digests = stored(text_digests(docs), "digests")
    real_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    span = digests.agg(F.min(real_id), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = 0 if span[0] is None else (span[0] + span[1]) // 2
    shards = span[2] // DIGESTS_PER_SHARD + 1
    history = build_index(digest_groups(digests.filter(F.col("doc_id") <= middle)), shards)
    groups = merge_into_index(history, digest_groups(digests.filter(F.col("doc_id") > middle)), shards)
    return digests.join(groups, "digest").select(
        restored_id("doc_id"),
        restored_id("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of :func:`exact_duplicates`, all columns kept.

    Where the row that stays is itself repeated, any one of its repetitions is kept.
    """
    found = stored(exact_duplicates(docs).select(filled_id("doc_id"), "text_sha256", "kept"), "found")
    ids = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"), F.bool_or("kept").alias("kept"))
    repeated = ids.filter("times > 1").select("doc_id")
    # The row is held as one value, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), filled_id("doc_id"))
    once = rows.join(ids.filter("times = 1 and kept"), "doc_id", "left_semi")

    # An id that several rows share does not tell them apart; their texts do.
    key = ["doc_id", "text_sha256"]
    texts = found.filter("kept").select(key).join(repeated, "doc_id", "left_semi")
    text = F.translate(F.coalesce("row.text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    several = likely_among(rows, "doc_id", repeated).withColumn("text_sha256", F.sha2(text, 256))
    several = several.join(texts, key, "left_semi").dropDuplicates(key)
    return once.select("row.*").union(several.select("row.*"))
