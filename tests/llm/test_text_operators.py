"""Operators on documents, against brute force or an exact round trip.

All texts are made up for the tests.
"""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import bpe, exact_dedup, language, packing, similarity_join
from marketlens.llm.bin_patterns import pack_lengths
from marketlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, keep_id string, component_id string"
LONG = " ".join(f"word{i % 977}" for i in range(9000))
BASE = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None, "", "  \n", "Same text here", "SAME text HERE", "same text here", "É", "é", "one two", "One  two",
    BASE, BASE + " more", BASE.upper(), BASE.replace("w30 ", ""), BASE + " " + " ".join(f"x{i}" for i in range(40)),
    LONG, LONG + " end", "中文 没有 空格", "a <|endoftext|> b", "tail  spaces  ", "12 %% 34",
]


def _word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, None, "x", "y") for i, text in enumerate(TEXTS)], SCHEMA)


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault((text or "").encode().lower(), []).append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(row) for row in exact_dedup.exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_perfect_hash_gives_each_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    hashed = exact_dedup.PerfectHash.build(words)
    assert sorted(hashed.slots(words)) == list(range(5000))
    assert hashed.slots(words + np.uint64(1)).max() < 5000


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_sets", [1000, 2])
def test_near_duplicates_match_all_pairs(docs, block_sets):
    sets = [_shingles(text) for text in TEXTS]
    reach = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    reach[i] = reach[j] = min(reach[i], reach[j])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in similarity_join.near_duplicates(docs, block_sets).collect()}
    assert got == {i: (len(s), reach[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7)], "a long, b long")
    got = {row.id: row.component for row in connected_components(links).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {500: 400}


def test_packing_keeps_every_token_side_by_side(docs):
    tokenizer = Tokenizer.from_file(_word_file())
    packed = packing.pack_documents(docs, _word_file(), with_ids=True)
    rows = packed.collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == ids.tobytes()
        assert [r.start for r in pieces] == [2048 * r.piece for r in pieces]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in pieces)
    for sequence in packing.sequences(packed).collect():
        own = sorted((r for r in rows if r.sequence_id == sequence.sequence_id), key=lambda r: r.offset)
        assert sequence.ids == b"".join(r.ids for r in own) and len(sequence.ids) <= 4 * 2048
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]


def test_patterns_hold_every_item_in_few_bins():
    lengths = np.random.default_rng(2).integers(1, 300, 20_000)
    counts = np.bincount(lengths, minlength=301)
    patterns = pack_lengths(counts)
    held = np.zeros_like(counts)
    for pattern in patterns:
        assert sum(length * count for length, count in pattern.items) <= 300
        for length, count in pattern.items:
            held[length] += pattern.bins * count
    assert (held == counts).all()
    assert sum(pattern.bins for pattern in patterns) <= 1.01 * lengths.sum() / 300 + 1


def test_bpe_equals_the_tokenizer_and_comes_back(docs):
    tokenizer = Tokenizer.from_file(_byte_file())
    encoded = bpe.encode_documents(docs, _byte_file())
    want = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}
    assert {row.doc_id: row.ids for row in encoded.collect()} == want
    decoded = {row.doc_id: row.text for row in bpe.decode_documents(encoded, _byte_file()).collect()}
    assert decoded == {i: text or "" for i, text in enumerate(TEXTS)}
    for row in bpe.token_digests(docs, _byte_file()).collect():
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, want[row.doc_id])).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_language_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    known = docs.select("doc_id", "lang")
    rows = language.cross_checked_languages(docs).join(known, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 150 and sum(row.lang == row.lang_pred for row in rows) > 0.97 * len(rows)


def test_texts_without_letters_have_no_language(docs):
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    got = {row.doc_id: (row.lang_pred, row.score) for row in language.cross_checked_languages(labelled).collect()}
    without = {i for i, text in enumerate(TEXTS) if not any(c.isalpha() for c in text or "")}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == without
    assert all(0 <= score <= 1 for _, score in got.values())
    assert language.keep_identified(labelled).count() == len(TEXTS) - len(without)


def test_texts_in_several_languages_stay(spark, data_root):
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    long = known.filter("length(text) > 1500").groupBy("lang").agg(F.min("text").alias("text"))
    parts = [row.text[at : at + 300] for at in range(0, 1500, 300) for row in long.collect()]
    odd = [(-1, " ".join(parts), None), (-2, "12 %% " * 400, None), (-3, None, None), (-4, "é", None)]
    docs = known.union(spark.createDataFrame(odd, known.schema))
    assert {row.doc_id for row in language.keep_identified(docs).filter("doc_id < 0").collect()} == {-1, -4}
    # No text can be so certain: only those too short to be judged stay.
    short = docs.filter(F.octet_length("text") < language.JUDGED_BYTES).filter(F.col("text").rlike(r"\p{L}"))
    assert language.keep_identified(docs, 1.1).count() == short.count()


def test_documents_without_any_label_stay(docs):
    with_letters = {i for i, text in enumerate(TEXTS) if any(c.isalpha() for c in text or "")}
    for least_certainty in (0.0, 0.5):
        kept = language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")), least_certainty)
        assert {row.doc_id for row in kept.collect()} == with_letters


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert similarity_join.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, _word_file()).count() == 0
    assert bpe.token_digests(none, _byte_file()).count() == 0
    assert language.cross_checked_languages(none).count() == 0


def test_number_signs_are_no_letters():
    assert [len(language.letter_windows(text)) for text in ("½ ²", "Ⅷ", "①", "12", "", "a½", "é")] == [0, 0, 0, 0, 0, 1, 1]
