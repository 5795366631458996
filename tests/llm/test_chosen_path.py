"""Near copies along chosen paths against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm.chosen_path import near_copies, needed_trees

RNG = random.Random(11)


def _words(count, kinds=5000):
    return [f"w{RNG.randrange(kinds)}" for _ in range(count)]


def _altered(words, changes):
    words = list(words)
    for _ in range(changes):
        words[RNG.randrange(len(words))] = f"x{RNG.randrange(10**6)}"
    return words


def _texts():
    texts = [None, "", " \t", "one", "One", "two words", "a b c d", "A b\nc  d", "a b c d e", "é É", "é é"]
    original, passage = _words(120), _words(60)
    texts += [" ".join(_altered(original, RNG.randrange(8))) for _ in range(60)]
    texts += [" ".join(_words(40) + passage + _words(40)) for _ in range(40)]
    drifting = _words(200)
    for _ in range(25):
        drifting = _altered(drifting, 4)
        texts.append(" ".join(drifting))
    texts += [" ".join(_words(8000)) + " end"] * 2
    texts.append(texts[-1].replace("end", "END other"))
    return texts


def _expected(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + 4]) for i in range(len(words) - 3)] or ([tuple(words)] if words else [])
        sets.append(set(runs))
    reach = list(range(len(texts)))
    for _ in range(2):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and reach[i] != reach[j]:
                    low, high = sorted((reach[i], reach[j]))
                    reach = [low if r == high else r for r in reach]
    return {i: (len(s), reach[i], reach[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("small_node", [3, 256])
def test_all_pairs(spark, small_node):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("x") for c in ("node", "tokens", "block", "leader", "set_id")}).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, small_node=small_node).collect()}
    assert got == _expected(texts)


def test_rows_without_id_and_repeated_ids(spark):
    same = "one two three four five six"
    rows = [(None, same), (5, same), (5, "another text altogether, with this id too"), (2, same + " "), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_copies(docs).select("doc_id", "component_id", "kept").collect()), key=str)
    assert got == sorted([(None, None, True), (5, 2, False), (5, 5, True), (2, 2, True), (3, 3, True)], key=str)
    assert near_copies(docs.limit(0)).collect() == []


def test_more_trees_for_a_smaller_chance():
    assert needed_trees(0.8, 3, 1e-6) == 14
    assert needed_trees(0.8, 3, 1e-3) < needed_trees(0.8, 5, 1e-3)
