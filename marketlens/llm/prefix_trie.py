"""The trie of all conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share the nodes of these turns. A
node is known by a fingerprint of its turns, so the trie is never built as a
whole: its nodes are groups of prefixes.

Subtree totals are found by time-forward processing. Nodes are sorted from the
deepest level up; each sends its totals to its parent through a priority queue in
the order of that sort, so they are there when the parent's turn comes. This is
done in shards, each a subtree of a bounded number of prefixes. The roots of the
shards send their totals to the nodes above, which are cut into shards of the same
bound again, until the root of the trie is reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.llm.positions import running_xor, with_positions
from marketlens.llm.spilling_queue import HELD, SpillingQueue

SHARD_PREFIXES = 1 << 10
PIECE_IDS = 1 << 10
_ROOT = "0-0"


def _fingerprint(a, b):
    return F.concat_ws("-", F.hex(a), F.hex(b))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth, length, id, parent, size``.

    ``size`` is the number of bytes of the prefix's last text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    known = turns.filter("conv_id is not null").select("conv_id", "turn", content.alias("content"), F.octet_length(text).alias("size"))
    placed = with_positions(stored(known, "turns"), ["conv_id"], ["turn", "content"])
    own = {"a": F.xxhash64("position", "content"), "b": F.xxhash64("content", "position", F.lit(1))}
    chained = running_xor(placed.withColumns(own | {"own_a": own["a"], "own_b": own["b"]}), ["conv_id"], ["a", "b"])
    below = chained.select(
        "conv_id",
        (F.col("position") + 1).alias("depth"),
        F.col("group_rows").alias("length"),
        _fingerprint("a", "b").alias("id"),
        _fingerprint(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent"),
        "size",
    )
    tops = placed.filter("position = 0").select("conv_id", F.col("group_rows").alias("length"))
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        tops = every.join(tops, "conv_id", "full").withColumn("length", F.coalesce("length", F.lit(0)))
    roots = tops.select("conv_id", F.lit(0).alias("depth"), "length", F.lit(_ROOT).alias("id"), F.lit(None).alias("parent"), F.lit(0).alias("size"))
    return stored(below.unionByName(roots), "prefixes")


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``id, ends_sha256``: SHA-256 of the sorted ids of the conversations that end at each node.

    The ids of a node are joined in pieces first, whatever their number, and the
    task that hashes a node reads its pieces one after the other.
    """
    ends = with_positions(prefixes.filter("depth = length").select("id", "conv_id"), ["id"], ["conv_id"])
    pieces = ends.groupBy("id", F.floor(F.col("position") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            found = []
            for key, ids in zip(batch["id"], batch["ids"]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=["id", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["id", "ends_sha256"])

    return pieces.repartition("id").sortWithinPartitions("id", "piece").select("id", "ids").mapInPandas(digest, "id string, ends_sha256 string")


def _sharded_nodes(prefixes: DataFrame, shard_prefixes: int) -> tuple[DataFrame, int]:
    """The nodes with their owner, parent and shard, and the number of rounds of shards.

    A node's weight is the number of prefixes in its subtree. Those of round r
    weigh at most ``shard_prefixes ** (r + 1)``, and their shard is the topmost
    node above them of at most that weight: at any depth of a shard there are at
    most ``shard_prefixes`` nodes of the round.
    """
    nodes = prefixes.groupBy("id").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        ((F.count(F.lit(1)) - 1) * F.min("size")).alias("saved"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = stored(nodes, "nodes")
    total = nodes.agg(F.max("weight")).first()[0] or 0
    limits = [shard_prefixes]
    while limits[-1] < total:
        limits.append(limits[-1] * shard_prefixes)

    # A conversation owns the nodes of which it is the smallest: the lower part of its path.
    shared = nodes.filter((F.col("n_convs") > 1) | (F.col("weight") > shard_prefixes))
    path = prefixes.select("conv_id", "depth", "id").join(shared.select("id", "weight", F.col("conv_id").alias("owner")), "id", "left")
    foreign = F.when(F.col("owner") != F.col("conv_id"), F.col("depth"))
    tops = [
        F.min_by("id", F.when(F.coalesce("weight", F.lit(0)) <= limit, F.col("depth"))).alias(f"top_{r}")
        for r, limit in enumerate(limits)
    ]
    paths = path.groupBy("conv_id").agg(F.max(foreign).alias("above"), F.max_by("owner", foreign).alias("above_owner"), *tops)
    round_ = F.coalesce(*(F.when(F.col("weight") <= limit, F.lit(r)) for r, limit in enumerate(limits)))
    sharded = nodes.join(paths, "conv_id").select(
        "id",
        "parent",
        "conv_id",
        "depth",
        F.when(F.col("depth") == F.col("above") + 1, F.col("above_owner")).when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        "saved",
        round_.alias("round"),
        F.coalesce(*(F.when(round_ == r, F.col(f"top_{r}")) for r in range(len(limits)))).alias("shard"),
    )
    return stored(sharded, "sharded-nodes"), len(limits)


def _subtree_totals(nodes: DataFrame, held: int) -> DataFrame:
    """Replace ``n_children, n_leaves, saved`` of each node by those of its subtree.

    On input they hold what the node has received from shards below, and its own
    savings. Only nodes of one shard are above each other here.
    """

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue = SpillingQueue(held)
        for batch in batches:
            totals = []
            columns = ("id", "parent", "shard", "depth", "n_children", "n_leaves", "saved")
            for node, parent, shard, depth, children, leaves, saved in zip(*(batch[c].tolist() for c in columns)):
                while (message := queue.first()) and message[:2] == (-depth, node):
                    children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
                    queue.pop()
                leaves = leaves or 1
                totals.append((children, leaves, saved))
                if node != shard:
                    queue.push((1 - depth, parent, leaves, saved))
            yield batch.assign(**dict(zip(("n_children", "n_leaves", "saved"), zip(*totals))))

    order = [F.col("shard"), F.col("depth").desc(), F.col("id")]
    return nodes.repartition("shard").sortWithinPartitions(*order).mapInPandas(sweep, nodes.schema)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_prefixes: int = SHARD_PREFIXES, held: int = HELD
) -> DataFrame:
    """Every distinct beginning of the conversations of ``turns``, with totals of its subtree.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and so
    are rows without a ``conv_id``. Turns are ordered by ``turn``, null first;
    equal ones in an order that depends on their content alone. A null role or
    text counts as empty. ``conversations`` may name, as ``conv_id``, ones
    without any turn, which only belong to the root.

    One row per node, the root with depth 0 included, unless there is no
    conversation at all. Subtrees include their top.

    * ``conv_id``: the smallest conversation that begins with the node's turns
    * ``depth``: the number of these turns
    * ``parent_conv_id``: ``conv_id`` of the node without the last turn
    * ``n_convs``: conversations that begin with them
    * ``n_children``, ``n_leaves``: next nodes, and nodes of the subtree without any
    * ``saved_tokens``: bytes of text that the subtree stores once instead of once
      per conversation
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here,
      ascending and joined by commas
    """
    prefixes = _prefixes(turns, conversations)
    nodes, rounds = _sharded_nodes(prefixes, shard_prefixes)
    received = None
    done = []
    for number in range(rounds):
        here = nodes.filter(F.col("round") == number)
        if received is None:
            here = here.withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})
        else:
            sums = received.groupBy(F.col("parent").alias("id")).agg(
                F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below")
            )
            here = here.join(sums, "id", "left").na.fill(0, ["n_children", "n_leaves", "below"])
            here = here.withColumn("saved", F.col("saved") + F.col("below")).drop("below")
        totals = stored(_subtree_totals(here.drop("round"), held), "subtrees")
        done.append(totals)
        sent = totals.filter("id = shard")
        received = sent if received is None else received.union(sent)
    every = done[0]
    for totals in done[1:]:
        every = every.unionByName(totals)
    return every.join(_end_digests(prefixes), "id", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
