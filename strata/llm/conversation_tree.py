"""A tree of the turns that conversations begin with, and totals over all its subtrees.

Conversations that start alike share the nodes of their common turns, so training on
the tree reads shared turns once.  A node is known by its smallest member and its depth.

Subtree totals come from tree contraction, so a conversation of many turns needs no
round for each.  Each phase first compresses chains: a node with a single child points
past it, and pointers double in length with every join until they reach the node that
ends the chain.  Then it rakes all leaves, adding their totals to their parents.  At least
half of all nodes go in each phase.  Chains are opened again in reverse order, which gives
each of their nodes its total from the node at the chain's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

BLOCK_BITS = 10  # turns of one conversation are ordered and summed up in blocks of 2**10
IDS_BITS = 10  # conversation ids are joined to text for ranges of 2**10
SUMS = ("n_leaves", "saved_tokens")
ID = ("id1", "id2")  # two independent hashes name a node; both are 0 for the root


def _before(rows: DataFrame, block: Column, parts: dict[str, Column], total: Column) -> DataFrame:
    """(conv_id, block, and each of ``parts`` over the conversation's earlier blocks), for blocks that have earlier ones."""
    blocks = rows.groupBy("conv_id", block.alias("block")).agg(*[part.alias(name) for name, part in parts.items()])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summed = blocks.select("conv_id", "block", *[total(name).over(earlier).alias(name) for name in parts])
    return stored(summed.where(F.col(next(iter(parts))).isNotNull()), "blocks")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node id, parent's id, n_bytes) for every turn of every conversation.

    Blocks of turns are numbered and hashed apart, so a very long conversation is no single task."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = stored(
        turns.select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
            F.xxhash64(role, text).alias("turn1"),
            F.xxhash64(F.lit(1), text, role).alias("turn2"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        ),
        "turns",
    )
    block = F.shiftright("turn", BLOCK_BITS)
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "turn1", "turn2")
    placed = turns.withColumn("block", block).join(_before(turns, block, {"n": F.count("*")}, F.sum), ["conv_id", "block"], "left")
    depth = (F.row_number().over(order) + F.coalesce("n", F.lit(0))).alias("depth")
    placed = placed.select("conv_id", depth, "turn1", "turn2", "n_bytes")
    placed = stored(placed.withColumns({c: F.xxhash64("depth", c) for c in ("turn1", "turn2")}), "turns")

    block = F.shiftright("depth", BLOCK_BITS)
    earlier = _before(placed, block, {"id1": F.bit_xor("turn1"), "id2": F.bit_xor("turn2")}, F.bit_xor)
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.withColumn("block", block).join(earlier, ["conv_id", "block"], "left")
    ids = {f"id{i}": F.bit_xor(f"turn{i}").over(so_far).bitwiseXOR(F.coalesce(f"id{i}", F.lit(0))) for i in (1, 2)}
    parents = {f"parent{i}": F.col(f"id{i}").bitwiseXOR(F.col(f"turn{i}")) for i in (1, 2)}
    return stored(joined.withColumns(ids).withColumns(parents).select("conv_id", "depth", *ID, "parent1", "parent2", "n_bytes"), "prefixes")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order and in parts."""
    node, digest = None, None
    for batch in batches:
        done = []
        for id1, id2, ids in zip(*(batch[c].to_pylist() for c in (*ID, "ids"))):
            if (id1, id2) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (id1, id2), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"id1": pa.int64(), "id2": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """(node id, ends_sha256) of the nodes at which conversations end."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *ID)).alias("last"))
    ends = conversations.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ID])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy(*ID, F.shiftright("conv_id", IDS_BITS).alias("range")).agg(ids.alias("ids"))
    in_order = parts.repartition(*ID).sortWithinPartitions(*ID, "range").select(*ID, "ids")
    return in_order.mapInArrow(_digests, "id1 long, id2 long, ends_sha256 string")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """(node, parent, n_convs, n_children, ends_sha256, and each node's own share of ``SUMS``).

    ``node`` and ``parent`` are structs of smallest member and depth."""
    common = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    same = [F.min(c).alias(c) for c in ("depth", "parent1", "parent2", "n_bytes")]
    root = conversations.agg(*common).where("n_convs > 0").withColumns({c: F.lit(0) for c in ("id1", "id2", "depth", "n_bytes")})
    nodes = prefixes.groupBy(*ID).agg(*common, *same).unionByName(root, allowMissingColumns=True)
    nodes = stored(nodes.withColumn("node", F.struct("conv_id", F.col("depth").cast("int").alias("depth"))).drop("conv_id", "depth"), "nodes")
    children = nodes.where("parent1 is not null").groupBy(F.col("parent1").alias("id1"), F.col("parent2").alias("id2")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("id1").alias("parent1"), F.col("id2").alias("parent2"), F.col("node").alias("parent"))
    joined = nodes.join(children, list(ID), "left").join(_ends(prefixes, conversations), list(ID), "left").join(parents, ["parent1", "parent2"], "left")
    own = {
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
        "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)),
    }
    return stored(joined.withColumns(own).select("node", "parent", "n_convs", "n_children", "ends_sha256", *SUMS), "nodes")


def _compress(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining nodes, chains).

    A chain row has a node with a single child, the node ``next`` that ends its chain, and
    what all nodes from it to that end, without the end, add to its total."""
    child = F.min(F.struct("node", *[f"up_{c}" for c in SUMS]))
    single = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), child.alias("child")).where("n = 1")
    sums = [(F.col(c) + F.col(f"child.up_{c}")).alias(c) for c in SUMS]
    chain = stored(live.join(single, "node").select("node", "parent", F.col("child.node").alias("next"), *sums, *[f"up_{c}" for c in SUMS]), "chain")
    done, open_rows = [], chain
    while not open_rows.isEmpty():
        ahead = reduce(DataFrame.unionByName, [*done, open_rows]).select(
            F.col("node").alias("next"), F.col("next").alias("after"), *[F.col(c).alias(f"more_{c}") for c in SUMS]
        )
        longer = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS}
        jumped = open_rows.join(ahead, "next", "left").withColumns(longer).drop(*[f"more_{c}" for c in SUMS])
        jumped = stored(jumped, "chain")
        done.append(jumped.where("after is null").drop("after"))
        open_rows = jumped.where("after is not null").drop("next").withColumnRenamed("after", "next")
    chain = reduce(DataFrame.unionByName, done, chain.limit(0))
    top = F.min_by(F.struct("parent", *[(F.col(c) + F.col(f"up_{c}")).alias(f"up_{c}") for c in SUMS]), F.col("node.depth"))
    tops = chain.groupBy(F.col("next").alias("node")).agg(top.alias("top"))
    rest = live.join(chain, "node", "left_anti").join(tops, "node", "left")
    moved = {c: F.when(F.col("top").isNotNull(), F.col(f"top.{c}")).otherwise(F.col(c)) for c in ("parent", *[f"up_{c}" for c in SUMS])}
    return stored(rest.withColumns(moved).drop("top"), "live"), chain.select("node", "next", *SUMS)


def _rake(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining nodes with the totals of their leaves added, the leaves with their totals)."""
    parents = live.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = live.join(parents, "node", "left_anti")
    added = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(c) + F.col(f"up_{c}")).alias(f"more_{c}") for c in SUMS])
    rest = live.join(parents, "node", "left_semi").join(added, "node", "left")
    rest = rest.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS}).drop(*[f"more_{c}" for c in SUMS])
    return stored(rest, "live"), leaves.select("node", *SUMS)


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """(node, ``SUMS`` over its subtree) for every node."""
    live = nodes.select("node", "parent", *SUMS, *[F.lit(0).cast("long").alias(f"up_{c}") for c in SUMS])
    totals, chains = [], []
    while not live.isEmpty():
        live, chain = _compress(live)
        live, leaves = _rake(live)
        chains.append(chain)
        totals.append(leaves)
    for chain in reversed(chains):
        known = reduce(DataFrame.unionByName, totals).select(F.col("node").alias("next"), *[F.col(c).alias(f"end_{c}") for c in SUMS])
        opened = chain.join(known, "next").select("node", *[(F.col(c) + F.col(f"end_{c}")).alias(c) for c in SUMS])
        totals.append(stored(opened, "totals"))
    return reduce(DataFrame.unionByName, totals, nodes.select("node", *SUMS).limit(0))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for a sequence of d turns with which its ``n_convs`` members
    begin; the root (depth 0) has all conversations.  ``conv_id`` is the smallest member,
    ``parent_conv_id`` the parent's.  ``n_leaves`` counts nodes without children in the
    node's subtree, itself included.  ``saved_tokens`` sums there the UTF-8 bytes of the
    node's last text for every member but one.  ``ends_sha256`` is the SHA-256 of the
    comma-joined ids of the members that end at the node, in numerical order.

    ``conversations`` (conv_id) may name conversations without turns.  Turns are ordered
    by ``turn``, null first, and equal ones by a hash of their content; repeated rows are
    turns of their own.  A null role or text counts as empty; rows without a conv_id are
    left out, and other columns are ignored.  No conversations give no rows.
    """
    turns = turns.where("conv_id is not null")
    prefixes = _prefixes(turns)
    given = prefixes.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select("conv_id")
    nodes = _nodes(prefixes, stored(given.distinct(), "conversations"))
    totals = _subtree_totals(nodes)
    return nodes.drop(*SUMS).join(totals, "node").select(
        "node.conv_id",
        F.col("node.depth").cast("long").alias("depth"),
        F.col("parent.conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", *SUMS, "ends_sha256",
    )
