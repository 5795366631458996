"""The prefix trie against one built in memory. All conversations are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.prefix_trie import prefix_trie
from marketlens.llm.spilling_queue import SpillingQueue


def _expected(conversations):
    """Rows of the trie over ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _turns(spark, conversations):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("shard_prefixes,held", [(4, 2), (4096, 1000)])
def test_many_shared_beginnings(spark, shard_prefixes, held):
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "bb", ""])) for _ in range(rng.randrange(6))] for c in range(60)}
    conversations |= {c: [("u", "same"), ("a", "reply")] for c in range(100, 130)}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(_turns(spark, conversations), ids, shard_prefixes, held).collect()
    assert {tuple(r) for r in got} == _expected(conversations)
    assert len(got) == len(_expected(conversations))


def test_odd_rows(spark):
    rows = [(7, None, None, None), (7, 2, "a", "x"), (7, 1, "u", ""), (None, 0, "u", "lost"), (9, 0, None, ""), (9, 3, "u", None), (9, 4, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({c: F.lit("x") for c in ("id", "depth", "position", "part", "size")})
    want = _expected({7: [("", ""), ("u", ""), ("a", "x")], 9: [("", ""), ("u", ""), ("a", "y")]})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == want
    assert prefix_trie(turns.limit(0)).collect() == []


def test_one_long_conversation(spark):
    conversations = {1: [("u", str(i)) for i in range(300)], 2: [("u", str(i)) for i in range(290)]}
    assert {tuple(r) for r in prefix_trie(_turns(spark, conversations), shard_prefixes=50).collect()} == _expected(conversations)


def test_queue_returns_entries_in_order():
    queue, rng, held = SpillingQueue(10), random.Random(1), []
    for _ in range(3000):
        if held and rng.random() < 0.4:
            held.sort()
            assert queue.first() == held[0] == queue.pop()
            held.pop(0)
        else:
            held.append((rng.randrange(50), rng.randrange(50)))
            queue.push(held[-1])
    assert [queue.pop() for _ in held] == sorted(held) and queue.first() is None
