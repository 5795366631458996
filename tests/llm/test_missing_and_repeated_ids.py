"""Rows without an id, repeated rows and ids too large for a double.

All rows are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.llm import archives, bpe, exact_dedup, language, packing, page_text, similarity_join, vector_search

LARGE = (1 << 60) + 1
SAME = "one two three four five six seven eight nine ten"
DOCS = [
    (None, "a text that has no id", "en"),
    (LARGE, SAME, "en"),
    (LARGE, SAME, "en"),
    (2, SAME + " ", "de"),
    (3, None, None),
    (None, SAME, "en"),
    (None, "a text that has no id", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    """All rows in one batch, beside columns whose names the operators use inside."""
    df = spark.createDataFrame(DOCS, "doc_id long, text string, lang string").coalesce(1)
    return df.withColumns({name: F.lit("x") for name in ("row", "count", "place", "chance", "_number", "text_sha256")})


def _ids(df, name="doc_id"):
    return sorted((row[name] for row in df.select(name).collect()), key=str)


def test_rows_keep_their_ids(docs):
    want = sorted((row[0] for row in DOCS), key=str)
    folder = os.environ["TOKENIZER_DIR"]
    words, pieces = os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.json")
    assert _ids(language.cross_checked_languages(docs)) == want
    assert _ids(packing.pack_documents(docs, words)) == want
    assert _ids(bpe.token_digests(docs, pieces)) == want
    assert _ids(bpe.decode_documents(bpe.encode_documents(docs, pieces), pieces)) == want
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html"))
    assert _ids(page_text.extract_main_text(pages), "page_id") == want


def test_exact_copies(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=str) == sorted(
        [(None, None, 2), (None, None, 2), (LARGE, LARGE, 3), (LARGE, LARGE, 3), (None, LARGE, 3), (2, 2, 1), (3, 3, 1)], key=str
    )
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.select("doc_id", "text").collect()), key=str) == sorted(
        [(None, "a text that has no id"), (LARGE, SAME), (2, SAME + " "), (3, None)], key=str
    )


def test_half_of_the_ids_is_indexed_beside_rows_without_one(spark, monkeypatch):
    indexed, build = [], exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda groups, shards: indexed.append(groups.count()) or build(groups, shards))
    rows = [(None, "no id")] + [(i, f"text {i}") for i in range(1, 11)]
    assert exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == 11
    assert indexed == [6]


def test_near_copies(docs):
    rows = similarity_join.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, None)] * 3 + [(LARGE, 2), (LARGE, 2), (2, 2), (3, 3)], key=str)
    assert _ids(similarity_join.drop_near_duplicates(docs)) == [2, 3, None, None, None]


def test_archived_pages(spark, scratch):
    rows = [(None, "a"), (None, "b"), (LARGE, "a"), (LARGE, "a"), (LARGE + 1, "c"), (7, "c")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit(None).cast("string")).coalesce(1)
    got = archives.read_records(archives.write_packages(pages, os.path.join(scratch, "packages")))
    assert sorted(map(tuple, got.select("page_id", "record_type", "refers_to").collect()), key=str) == sorted(
        [
            (None, "revisit", LARGE),
            (None, "response", None),
            (LARGE, "response", None),
            (LARGE, "response", None),
            (LARGE + 1, "response", None),
            (7, "revisit", LARGE + 1),
        ],
        key=str,
    )


def test_neighbours(spark):
    rows = [(None, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (50, [1.0, 2.0]), (LARGE, [2.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = vector_search.nearest_neighbours(vectors, 50).select("query_id", "rank", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 50), (0, 2, LARGE), (50, 1, 0), (50, 2, LARGE)]
