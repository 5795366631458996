"""Hash trees and proofs against a plain computation of the same tree."""

import hashlib
import random

import pytest

from marketlens.llm.merkle import build_manifest, document_manifest, folded_root
from pyspark.sql import functions as F


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _grow(nodes):
    """The root over ``nodes`` and for each of them its siblings on the way up."""
    paths, level = [[] for _ in nodes], list(enumerate(nodes))
    spans = [[i] for i in range(len(nodes))]
    level = list(nodes)
    while len(level) > 1:
        above, above_spans = [], []
        for i in range(0, len(level), 2):
            run = level[i : i + 2]
            for side, span in enumerate(spans[i : i + 2]):
                for leaf in span:
                    paths[leaf] += run[:side] + run[side + 1 :]
            above.append(_hash("".join(run)))
            above_spans.append(sum(spans[i : i + 2], []))
        level, spans = above, above_spans
    return level[0], paths


def _manifest(rows):
    """``rows`` of ``(name, order, digest)``: the expected subroot, root and siblings of each."""
    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: sorted((r for r in rows if r[0] == n), key=lambda r: r[1]) for n in names}
    grown = {n: _grow([r[2] for r in tree]) for n, tree in trees.items()}
    root, upper = _grow([grown[n][0] for n in names])
    return {
        (n, r[1]): (grown[n][0], root, "".join(path + upper[at]))
        for at, n in enumerate(names)
        for r, path in zip(trees[n], grown[n][1])
    }


@pytest.mark.parametrize("levels", [2, 8])
def test_trees_of_many_sizes(spark, levels):
    sizes = {None: 5, "": 1, "a": 2, "Z": 3, "é": 16, "b": 17, "zz": 70}
    rows = [(name, i * 3, _hash(f"{name}{i}")) for name, size in sizes.items() for i in range(size)]
    random.Random(1).shuffle(rows)
    got = build_manifest(spark.createDataFrame(rows, "tree string, id long, digest string").withColumn("name", F.col("tree")), ["id"], levels)
    got = got.withColumn("folded", folded_root(F.col("digest"), F.col("steps"), F.col("siblings"))).collect()
    want = _manifest(rows)
    assert {(r.name, r.id): (r.subroot, r.root, r.siblings) for r in got} == want
    assert len(got) == len(rows) and all(r.folded == r.root for r in got)


def test_documents_with_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "é:", "en", 4, ""), (2, "é:", "en", 4, ""), (None, "s", "en", -1, "x" * 100000), (3, "", "", 0, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({c: F.lit("x") for c in ("tree", "leaf", "position", "members", "_part")})
    got = document_manifest(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("steps"), F.col("siblings"))).collect()
    assert sorted(r.leaf for r in got) == sorted(
        map(_hash, ["1:1----", "1:23:é:2:en1:40:", "1:23:é:2:en1:40:", "-1:s2:en2:-1100000:" + "x" * 100000, "1:30:0:1:01:a"])
    )
    assert all(r.folded == r.root for r in got)
    assert document_manifest(docs.limit(0)).collect() == []


def test_a_changed_record_is_found(spark):
    rows = [("a", i, _hash(str(i))) for i in range(9)]
    proven = build_manifest(spark.createDataFrame(rows, "tree string, id long, digest string"), ["id"])
    changed = F.when(F.col("id") == 4, F.sha2(F.lit("other"), 256)).otherwise(F.col("digest"))
    wrong = proven.filter(folded_root(changed, F.col("steps"), F.col("siblings")) != F.col("root"))
    assert [r.id for r in wrong.collect()] == [4]
