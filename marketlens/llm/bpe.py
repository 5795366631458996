"""Byte-level BPE of whole texts that encodes shared passages once.

Texts are cut where a rolling hash over the last bytes has a certain value, so a
passage that several documents share is cut into the same chunks wherever it
stands. The ids of a chunk are kept and reused. A cut may fall inside a token;
therefore only the part of a chunk between two safe places is kept, and the text
around each join is encoded again from the last safe place before it to the
first one after it. What has to be encoded is cut at its safe places too, and the ids
of the words between them are kept, up to a fixed number. At a safe place (white space after a printable character) no
token can cross, so both sides agree with an encoding of the whole text exactly.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.common import filled_id, restored_id

CHUNK_BITS = 9
WINDOW_DOUBLINGS = 4
KEPT_BYTES = 48 << 20
KEPT_WORDS = 400_000
SLICE_CHARS = 1 << 20

_FIRST_SAFE = re.compile(rb"[!-~](?=[ \n])")
_LAST_SAFE = re.compile(rb"(?s).*[!-~](?=[ \n])")
# From one safe place to the next.
_WORD = re.compile(rb"(?s)(?=.)[ \n]*[^ \n]*(?:(?<![!-~])[ \n]+[^ \n]*)*")


def cut_places(data: np.ndarray, bits: int = CHUNK_BITS) -> np.ndarray:
    """Where chunks of ``data`` (UTF-8 bytes) end, about every ``2**bits`` bytes.

    Each place depends on the 16 bytes before it alone and never splits a
    character.
    """
    spread = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
    hashed = spread[data]
    for doubling in range(WINDOW_DOUBLINGS):
        width = 1 << doubling
        hashed[width:] += hashed[:-width] << np.uint32(width)
    cuts = np.flatnonzero(hashed[:-1] >> np.uint32(32 - bits) == 0) + 1
    return cuts[data[cuts] & 0xC0 != 0x80]


class ChunkTokenizer:
    """Encodes and decodes texts as the tokenizer file at ``path`` does.

    The file must hold a byte-level BPE that splits before white space.
    Truncation and padding are off, no special tokens are added.
    """

    def __init__(self, path: str, chunk_bits: int = CHUNK_BITS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk_bits = chunk_bits
        self.chunks: dict[bytes, tuple | None] = {}
        self.joins: dict[bytes, list[int]] = {}
        self.words: dict[bytes, list[int]] = {}
        self.kept = 0
        self._token_bytes = self._read_token_bytes(path)
        self._token_sizes = np.zeros(max(self._token_bytes) + 1, np.int64)
        for i, token in self._token_bytes.items():
            self._token_sizes[i] = len(token)
        self.decimals = [str(i) for i in range(len(self._token_sizes))]

    def _read_token_bytes(self, path: str) -> dict[int, bytes]:
        """The bytes of every token; the vocabulary writes each byte as a printable character."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            added = {token["id"] for token in json.load(file)["added_tokens"]}
        return {
            i: token.encode() if i in added else bytes(byte_of[c] for c in token)
            for token, i in self.tokenizer.get_vocab().items()
        }

    def _encode_words(self, words: list[bytes]) -> None:
        """Learn the ids of ``words``, most of them with a single call."""
        inner = [w for w in words if w[0] in b" \n" and 33 <= w[-1] <= 126]
        if inner:
            ids = self.tokenizer.encode(b"".join(inner).decode(), add_special_tokens=False).ids
            ends = np.searchsorted(np.cumsum(self._token_sizes[ids]), np.cumsum([len(w) for w in inner])) + 1
            self.words.update((w, ids[a:b]) for w, a, b in zip(inner, [0, *ends.tolist()], ends.tolist()))
        outer = list(set(words).difference(inner))
        found = self.tokenizer.encode_batch([w.decode() for w in outer], add_special_tokens=False)
        self.words.update((w, encoding.ids) for w, encoding in zip(outer, found))

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        split = [_WORD.findall(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.words))
        self._encode_words(new)
        ids = [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]
        if len(self.words) > KEPT_WORDS:
            for word in new:
                del self.words[word]
        return ids

    def _learn_chunks(self, chunks: Iterable[bytes]) -> None:
        new = list(set(chunks).difference(self.chunks))
        spans = []
        for chunk in new:
            first, last = _FIRST_SAFE.search(chunk), _LAST_SAFE.match(chunk)
            spans.append((first.end(), last.end()) if first else None)
        inner = self._encode([chunk[slice(*span)] if span else b"" for chunk, span in zip(new, spans)])
        for chunk, span, ids in zip(new, spans, inner):
            self.chunks[chunk] = (chunk[: span[0]], ids, chunk[span[1] :]) if span else None
            self.kept += 2 * len(chunk) + 8 * len(ids) + 300

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text."""
        if self.kept > KEPT_BYTES:
            self.chunks.clear()
            self.joins.clear()
            self.kept = 0
        encoded = [text.encode() for text in texts]
        ends = np.cumsum([len(text) for text in encoded])
        data = b"".join(encoded)
        cuts = cut_places(np.frombuffer(data, np.uint8), self.chunk_bits) if data else np.zeros(0, np.int64)
        within = np.searchsorted(cuts, [0, *ends])
        split = []
        for text, start, low, high in zip(encoded, [0, *ends], within, within[1:]):
            places = [0, *(cuts[low:high] - start).tolist(), len(text)]
            split.append([text[a:b] for a, b in zip(places, places[1:]) if a < b])
        self._learn_chunks(chunk for chunks in split for chunk in chunks)

        # Alternately the text around a join and the ids between two joins.
        woven = []
        for chunks in split:
            parts, join = [], b""
            for chunk in chunks:
                known = self.chunks[chunk]
                if known is None:
                    join += chunk
                else:
                    parts += (join + known[0], known[1])
                    join = known[2]
            woven.append([*parts, join])
        new = list({join for parts in woven for join in parts[::2]}.difference(self.joins))
        for join, ids in zip(new, self._encode(new)):
            self.joins[join] = ids
            self.kept += len(join) + 8 * len(ids) + 200
        return [
            [i for at, part in enumerate(parts) for i in (part if at % 2 else self.joins[part])] for parts in woven
        ]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self._token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def _chunk_tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


def _slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows of ``batch`` in runs of about ``SLICE_CHARS``, to bound what is held at once."""
    run = np.cumsum([len(text or "") for text in batch["text"]], dtype=np.int64) // SLICE_CHARS
    for _, part in batch.groupby(run, sort=False):
        yield part


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every whole ``text``; a null text counts as empty.

    ``tokenizer`` is the path of the tokenizer file, readable on every executor.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch):
                ids = _chunk_tokenizer(tokenizer).encode([text or "" for text in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids})

    encoded = docs.select(filled_id("doc_id"), "text").mapInPandas(encode, "doc_id long, ids array<int>")
    return encoded.select(restored_id("doc_id"), "ids")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, text`` for the ids of :func:`encode_documents`."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [_chunk_tokenizer(tokenizer).decode(ids) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    decoded = encoded.select(filled_id("doc_id"), "ids").mapInPandas(decode, "doc_id long, text string")
    return decoded.select(restored_id("doc_id"), "text")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text and decode it again, and return digests of both.

    One row per document: ``doc_id, n_tokens, ids_sha256`` (decimal ids joined
    by commas) and ``decoded_sha256`` (the decoded text in UTF-8). Encoding and
    decoding share a task, so the ids never leave it.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _chunk_tokenizer(tokenizer)
        for batch in batches:
            for part in _slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"], coder.encode([text or "" for text in part["text"]])):
                    listed = hashlib.sha256(",".join(map(coder.decimals.__getitem__, ids)).encode()).hexdigest()
                    decoded = hashlib.sha256(coder.decode(ids).encode()).hexdigest()
                    rows.append((doc_id, len(ids), listed, decoded))
                yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    digests = docs.select(filled_id("doc_id"), "text").mapInPandas(digest, schema)
    return digests.select(restored_id("doc_id"), "n_tokens", "ids_sha256", "decoded_sha256")
