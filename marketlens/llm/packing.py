"""Tokenized documents packed into training sequences of a fixed length.

Only the histogram of piece lengths reaches the driver, at most one number per
possible length. The patterns found for it (see :mod:`bin_patterns`) say which
place the first, second, ... piece of each length takes; pieces are numbered
within their length without bringing them together.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlens.llm.bin_patterns import Pattern, pack_lengths
from marketlens.llm.common import filled_id, restored_id, stored

END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
CACHED_WORDS = 1_000_000
JOINED_WORDS = 2000
_PLAIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
_KEEPS_CASE = re.compile("<\\||[\u03a3\u0130]")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, place long"


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space.

    No token of such a tokenizer crosses a space or line break, so the ids of
    each stretch between them are looked up once and kept for later texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.model = self.tokenizer.model
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        probes = ["word", "na\u00efve", "stra\u00dfe"]
        self.direct = all(self._plain_ids(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in probes)
        self.known: dict[str, bytes] = {}

    def _plain_ids(self, word: str) -> list[int]:
        """The ids of a word of small Latin letters, which needs no normalising or splitting."""
        shown = word if word.isascii() else self.bytes.pre_tokenize_str(word)[0][0]
        return [token.id for token in self.model.tokenize(shown)]

    def _folded(self, text: str) -> str:
        """Lower case, as the tokenizer itself would make it, so that more words are known.

        Left alone are texts where that is not certain: with a control token, a
        capital sigma, whose small form depends on its place, or a dotted
        capital I, whose small form is two characters.
        """
        return text.lower() if self.lowers and not _KEEPS_CASE.search(text) else text

    def _learn(self, words: set[str]) -> None:
        # A full stop or comma after a letter is a token of its own.
        ended = [word for word in words if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha()]
        new = list(words.difference(ended).union((word[:-1] for word in ended), ".,").difference(self.known))
        if self.direct:
            self.known.update((word, np.array(self._plain_ids(word), "<u4").tobytes()) for word in new if _PLAIN.fullmatch(word))
            new = [word for word in new if word not in self.known]
        for at in range(0, len(new), JOINED_WORDS):
            some = new[at : at + JOINED_WORDS]
            encoded = self.tokenizer.encode("\n".join(some), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            begins = np.array([offset[0] for offset in encoded.offsets], np.int64)
            ends = np.searchsorted(begins, np.cumsum([len(word) + 1 for word in some]))
            self.known.update((word, part.tobytes()) for word, part in zip(some, np.split(ids, ends)))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in ended)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [self._folded(text).replace("\n", " ").split(" ") for text in texts]
        self._learn({word for words in split for word in words}.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(1)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents as token ids, each ended by id 0, in pieces of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers file that drops white space,
    readable on every executor. Returns ``doc_id, piece, start, length,
    ids_crc32, ids`` (null unless ``with_ids``), plus ``part`` and ``place``,
    which number the pieces of each length within a task. Only the last piece of
    a document may be shorter than ``capacity``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                some, rows = batch.iloc[at : at + 256], []
                texts = [text or "" for text in some["text"]]
                for doc_id, ids in zip(some["doc_id"], _word_tokenizer(tokenizer).encode(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append(
                            (doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None, part, seen[length])
                        )
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in PIECE_SCHEMA.split(", ")])

    pieces = docs.select(filled_id("doc_id"), "text").mapInPandas(cut, PIECE_SCHEMA)
    return pieces.withColumn("doc_id", restored_id("doc_id"))


def _places(patterns: list[Pattern]) -> pd.DataFrame:
    """For runs of equally long pieces, where the first one goes.

    The pieces from ``first`` on fill ``each`` places side by side in sequence
    after sequence, from ``sequence`` and ``offset`` on.
    """
    used, runs, sequence = {}, [], 0
    for bins, items in patterns:
        offset = 0
        for length, each in items:
            first = used.get(length, 0)
            runs.append((length, first, each, sequence, offset))
            used[length] = first + bins * each
            offset += length * each
        sequence += bins
    columns = ["length", "first", "each", "sequence", "offset"]
    return pd.DataFrame(runs, columns=columns, dtype=np.int64).sort_values(["length", "first"], ignore_index=True)


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of :func:`token_pieces`.

    Pieces of one sequence lie side by side from offset 0 on and hold at most
    ``capacity`` tokens together. ``part`` and ``place`` are dropped.
    """
    counts = pieces.groupBy("part", "length").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect():
        histogram[row["length"]] = row["count"]
    runs = _places(pack_lengths(histogram))
    starts = [np.searchsorted(runs["length"], n) for n in range(capacity + 2)]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.zeros(len(length), np.int64)
        for n in length.unique():
            own = (length == n).to_numpy()
            firsts = runs["first"].to_numpy()[starts[n] : starts[n + 1]]
            row[own] = starts[n] + np.searchsorted(firsts, number[own], side="right") - 1
        run = runs.iloc[row]
        at = number.to_numpy() - run["first"].to_numpy()
        each = run["each"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": run["sequence"].to_numpy() + at // each,
                "offset": run["offset"].to_numpy() + at % each * length.to_numpy(),
            }
        )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["part", "length"])
        .withColumn("_at", place("length", F.col("place") + F.col("before")))
        .withColumns({"sequence_id": F.col("_at.sequence_id"), "offset": F.col("_at.offset")})
        .drop("_at", "part", "place", "before")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty document,
    which still has its end token. Returns one row per piece: ``doc_id, piece,
    start, length, ids_crc32, ids, sequence_id, offset``; the ids themselves only
    if ``with_ids``. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, with_ids), "pieces")
    return assign_sequences(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence: ``sequence_id, ids`` (little-endian 32-bit).

    ``packed`` comes from :func:`pack_documents` with ``with_ids``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )
