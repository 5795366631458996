"""A hash tree over a dataset, with a proof for every record.

The records of a group, in order, are the leaves of its tree: as long as a level
has several nodes, every two consecutive ones are hashed into one of the next
level, a last single one by itself. The roots of the groups, in order, are the
leaves of one more tree, whose root stands for the whole dataset.

Levels are handled as text. An aligned block of leaves keeps each of its levels
as one string of hex digests. Substrings of a fixed width, two digests long, hash
into the next level; the substring beside a node is its sibling, so the siblings on a
leaf's way up are substrings too. The roots of the blocks are the leaves of the
same step on far fewer rows, until each tree has a single root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored
from marketlens.llm.positions import with_positions

BLOCK_LEVELS = 8
_DIGEST = 64  # hex digits of a SHA-256 digest


def record_digest(*values: Column) -> Column:
    """SHA-256 in lowercase hex of a record's values, integers as decimals.

    A null is written as ``-``, any other value as its number of UTF-8 bytes, a
    colon and the value, so different records never give the same input.
    """
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One row per tree and aligned block of ``2**height`` nodes, with its levels and its root.

    ``nodes`` has ``tree, position, group_rows`` (the nodes of the tree) and
    ``digest``; all columns but the tree's are kept in ``members``. A level that
    the tree does not have is null.
    """
    others = [c for c in nodes.columns if c not in ("tree", "position", "group_rows")]
    blocks = nodes.groupBy("tree", F.shiftright("position", height).alias("block")).agg(
        F.first("group_rows").alias("tree_nodes"),
        F.sort_array(F.collect_list(F.struct("position", *others))).alias("members"),
    )
    # Twice the width of a digest holds two siblings, or a last one alone.
    levels = {"level_0": "array_join(members.digest, '')"}
    for level in range(height):
        levels[f"level_{level + 1}"] = f"""
            if(tree_nodes > {1 << level}, array_join(transform(
                sequence(0, int((length(level_{level}) - 1) / {2 * _DIGEST})),
                i -> sha2(substring(level_{level}, i * {2 * _DIGEST} + 1, {2 * _DIGEST}), 256)), ''), null)"""
    for name, value in levels.items():
        blocks = blocks.withColumn(name, F.expr(value))
    return blocks.withColumn("block_root", F.coalesce(*reversed(levels)))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The blocks of ``nodes``, those of their roots and so on, until every tree is one block."""
    rounds = []
    while True:
        rounds.append(stored(_blocks(nodes, height), "tree-blocks"))
        largest = rounds[-1].agg(F.max("tree_nodes")).first()[0] or 0
        if largest <= 1 << height:
            return rounds
        nodes = rounds[-1].select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("tree_nodes") / (1 << height)).alias("group_rows"),
            F.col("block_root").alias("digest"),
        )


def _descend(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The members of the first blocks, each with its whole way up.

    ``above`` has ``tree, steps, siblings`` for the way from each tree's root on;
    further columns are handed down to the members of the tree.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    handed = [c for c in above.columns if c not in ("tree", "block", "steps", "siblings")]
    place = f"int(member.position & {(1 << height) - 1})"
    beside = [f"substring(level_{i}, (shiftright({place}, {i}) ^ 1) * {_DIGEST} + 1, {_DIGEST})" for i in range(height)]
    found_siblings = ", ".join(f"coalesce({text}, '')" for text in beside)
    found_steps = ", ".join(
        f"""CASE WHEN level_{i + 1} IS NULL THEN '' WHEN {text} = '' THEN '-'
            WHEN getbit({place}, {i}) = 1 THEN 'l' ELSE 'r' END"""
        for i, text in enumerate(beside)
    )
    way = F.expr(f"""
        transform(members, member -> struct(
            member, concat({found_steps}, steps) AS steps, concat({found_siblings}, siblings) AS siblings))""")
    for blocks in reversed(rounds):
        found = blocks.join(above, ["tree", "block"]).select("tree", *handed, F.explode(way).alias("way"))
        above = found.select("tree", *handed, F.col("way.member.position").alias("block"), "way.steps", "way.siblings", "way.member")
        members, above = above, above.drop("member")
    return members.drop("block")


def build_manifest(records: DataFrame, order: Sequence[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The hash tree over ``records`` and the proof of each.

    ``records`` has ``tree`` (the name of its group, may be null), ``digest`` (of
    the record) and any other columns, of types that can be sorted. Within a tree
    records are ordered by ``order``, nulls first, equal ones in any order; trees
    by the bytes of their name, null first. Returns every record with all its
    columns but ``tree``, and

    * ``subroot``, the root of its tree, and ``root``, that of the dataset;
    * ``steps``, one letter per level up to the root: the sibling is on the left
      (``l``), on the right (``r``) or missing (``-``);
    * ``siblings``, the digests of these siblings, one after the other.

    Without records the result is empty.
    """
    kept = [c for c in records.columns if c != "tree"]
    named = records.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")))
    trees = _climb(with_positions(stored(named, "leaves"), ["tree"], order).drop("part"), block_levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("block_root").alias("digest"))
    top = _climb(with_positions(subroots, ["tree"], ["name"]).drop("part"), block_levels)
    root = top[-1].select("tree", F.lit("").alias("steps"), F.lit("").alias("siblings"), F.col("block_root").alias("root"))
    shared = _descend(top, root, block_levels).select(
        F.col("member.name").alias("tree"), "steps", "siblings", F.col("member.digest").alias("subroot"), "root"
    )
    proven = _descend(trees, shared, block_levels)
    return proven.select(*(F.col("member")[c].alias(c) for c in kept), "subroot", "root", "steps", "siblings")


def folded_root(digest: Column, steps: Column, siblings: Column) -> Column:
    """The root that a record's digest leads to with the proof of :func:`build_manifest`.

    It equals the root of the dataset only if the record is the one that was
    there when the manifest was built.
    """

    def climb(state: Column, step: Column) -> Column:
        node, at = state["node"], state["at"]
        beside = F.substring(siblings, at, F.lit(_DIGEST))
        return F.struct(
            F.when(step == "l", F.sha2(F.concat(beside, node), 256))
            .when(step == "r", F.sha2(F.concat(node, beside), 256))
            .when(step == "-", F.sha2(node, 256))
            .otherwise(node)
            .alias("node"),
            F.when(step.isin("l", "r"), at + _DIGEST).otherwise(at).alias("at"),
        )

    start = F.struct(digest.alias("node"), F.lit(1).alias("at"))
    return F.aggregate(F.split(steps, ""), start, climb, lambda state: state["node"])


def document_digest(n_chars: Column | None = None) -> Column:
    """The digest of a row of documents, if wanted with another ``n_chars``."""
    length = F.col("n_chars") if n_chars is None else n_chars
    return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))


def document_manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, steps, siblings`` for every row of documents, with one tree per ``lang``."""
    records = docs.select("doc_id", F.col("lang").alias("tree"), document_digest().alias("digest"))
    return build_manifest(records, ["doc_id"]).withColumnRenamed("digest", "leaf")
