"""The whole pipeline on a small table of odd documents, made up for the test."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STORY = " ".join(f"word{i}" for i in range(80))
TEXTS = {
    1: None, 2: "", 3: "12 %% 34", 4: "Same text", 5: "SAME text", 6: STORY, 7: STORY + " more", 8: "é",
    9: " ".join(f"other{i}" for i in range(3000)),
}


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder)


@pytest.mark.parametrize("label", ["aa", None])
def test_one_of_each_group_is_packed(spark, scratch, label):
    rows = [(i, text, label, None, None) for i, text in TEXTS.items()]
    packed = _run(spark, scratch, rows + rows[5:8]).collect()
    assert {row.doc_id for row in packed} == {5, 6, 8, 9}
    pieces = {row.doc_id: sum(other.doc_id == row.doc_id for other in packed) for row in packed}
    assert pieces[5] == 1 and pieces[9] > 1


def test_no_documents_give_no_sequences(spark, scratch):
    assert _run(spark, scratch, []).count() == 0
