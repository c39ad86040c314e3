"""The tree of shared beginnings of conversations, with totals of every subtree.

Conversations that begin with the same turns share a node for each of these
turns, so a model has to read them only once. Totals over subtrees come from
parallel tree contraction: each round takes all leaves off the tree (rake) and
takes nodes out of chains without branches (compress), until the root is left.
Then the nodes taken out of chains get their totals back, last round first.
So deep trees need few rounds, and no task ever holds a whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

ROOT = bytes(16)
#: Conversation ids that one row holds at most while the lists of ids are put together.
IDS_IN_A_ROW = 4096


def _path_nodes(turns: DataFrame) -> DataFrame:
    """One row per turn with its node: the digest of all turns up to it. ``last`` marks a conversation's final turn."""
    digest = F.concat(F.unhex(F.md5("role")), F.unhex(F.md5("text")))
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.select("conv_id", "turn", digest.alias("digest"), F.length("text").cast("long").alias("size"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, node, depth, held = None, ROOT, 0, None
        names = ["conv_id", "depth", "node", "parent", "size", "last"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for b in batches:
            out = []
            for c, turn, size in zip(*(b.column(n).to_pylist() for n in ("conv_id", "digest", "size")), strict=True):
                if held:
                    out.append((*held, c != conv))
                if c != conv:
                    conv, node, depth = c, ROOT, 0
                parent, node, depth = node, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
                held = (c, depth, node, parent, size)
            if out:
                yield batch(out)
        if held:
            yield batch([(*held, True)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.mapInArrow(chained, "conv_id long, depth long, node binary, parent binary, size long, last boolean")


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    Ids are first joined in many tasks, also those of one node, so that the task
    that digests a node's list reads few rows even if most conversations end there.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        for b in batches:
            out = []
            for n, c in zip(b.column("node").to_pylist(), b.column("conv_id").to_pylist(), strict=True):
                if ids and (n != node or len(ids) == IDS_IN_A_ROW):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = n
                ids.append(c)
            yield pieces(out)
        if ids:
            yield pieces([(node, ids[0], ",".join(map(str, ids)))])

    def pieces(rows: list[tuple]) -> pa.RecordBatch:
        node, first, text = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(first, pa.int64()), pa.array(text, pa.string())], ["node", "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for b in batches:
            done = []
            for n, text in zip(b.column("node").to_pylist(), b.column("ids").to_pylist(), strict=True):
                if n == node:
                    sha.update(b"," + text.encode())
                else:
                    if sha:
                        done.append((node, sha.hexdigest()))
                    node, sha = n, hashlib.sha256(text.encode())
            yield digests(done)
        if sha:
            yield digests([(node, sha.hexdigest())])

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        node, sha = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(sha, pa.string())], ["end_node", "ends_sha256"])

    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = parts.mapInArrow(joined, "node binary, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "end_node binary, ends_sha256 string")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node, as columns ``node`` and ``total_<value>``.

    ``tree`` has ``node``, ``parent`` (NULL for a root) and the values. While the
    tree shrinks, ``own_<value>`` collects what a node has from children that
    left, and ``up_<value>`` what its former parents had, which counts above it only.
    """
    own, up = [f"own_{v}" for v in values], [f"up_{v}" for v in values]
    active = tree.select("node", "parent", *[F.col(v).alias(o) for v, o in zip(values, own, strict=True)], *[F.lit(0).cast("long").alias(u) for u in up])
    left: list[DataFrame] = []  # nodes that left in each round, with the child that a chain node waits for
    turn = 0
    while not active.isEmpty():
        turn += 1
        children = active.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_node")).agg(F.count(F.lit(1)).alias("_children"))
        seen = active.join(children, F.col("node") == F.col("_node"), "left").drop("_node")
        leaf = F.col("_children").isNull()
        # In a chain, a node may leave only if its child stays, so chance decides anew in every round.
        chain = (F.col("_children") == 1) & F.col("parent").isNotNull() & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
        seen = seen.withColumns({"_leaf": leaf, "_chain": F.coalesce(chain, F.lit(False))})
        news = seen.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_node")).agg(
            *[F.coalesce(F.sum(F.when(F.col("_leaf"), F.col(o) + F.col(u))), F.lit(0)).alias(f"_{o}") for o, u in zip(own, up, strict=True)],
            *[F.coalesce(F.sum(F.when(~F.col("_leaf"), F.col(u))), F.lit(0)).alias(f"_{u}") for u in up],
            F.max(F.when(~F.col("_leaf") & ~F.col("_chain"), F.col("node"))).alias("_stays"))
        now = seen.join(news, F.col("node") == F.col("_node"), "left").drop("_node")
        now = now.withColumns({o: F.col(o) + F.coalesce(f"_{o}", F.lit(0)) for o in own})
        now = now.withColumn("waits_for", F.when(F.col("_chain"), F.col("_stays")))
        now = stored(now.select("node", "parent", *own, *up, "_leaf", "waits_for", *[f"_{u}" for u in up]), "contracted-tree")
        gone = F.col("_leaf") | F.col("waits_for").isNotNull()
        # Nodes that left earlier between a chain node and its child count in its total as well.
        between = [F.when(F.col("waits_for").isNotNull(), F.col(f"_{u}")).otherwise(F.lit(0)) for u in up]
        left.append(now.where(gone).select("node", "waits_for", *[(F.col(o) + b).alias(o) for o, b in zip(own, between, strict=True)]))
        skipped = now.where(F.col("waits_for").isNotNull()).select(
            F.col("waits_for").alias("_node"), F.col("parent").alias("_parent"),
            *[(F.col(o) + F.col(u)).alias(f"_{u}") for o, u in zip(own, up, strict=True)])
        active = now.where(~gone).drop(*[f"_{u}" for u in up]).join(skipped, F.col("node") == F.col("_node"), "left").select(
            "node", F.when(F.col("_node").isNotNull(), F.col("_parent")).otherwise(F.col("parent")).alias("parent"), *own,
            *[(F.col(u) + F.coalesce(f"_{u}", F.lit(0))).alias(u) for u in up])
    totals = None
    for nodes in reversed(left):
        done = nodes.where(F.col("waits_for").isNull()).select("node", *own)
        if totals is not None:
            below = totals.select(F.col("node").alias("_node"), *[F.col(o).alias(f"_{o}") for o in own])
            waiting = nodes.where(F.col("waits_for").isNotNull()).join(below, F.col("waits_for") == F.col("_node"))
            done = done.unionByName(waiting.select("node", *[(F.col(o) + F.col(f"_{o}")).alias(o) for o in own])).unionByName(totals)
        totals = stored(done, "subtree-totals")
    if totals is None:
        totals = active.select("node", *own)
    return totals.select("node", *[F.col(o).alias(f"total_{v}") for o, v in zip(own, values, strict=True)])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the textless root on.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, NULL first, and equal numbers by a digest of
    the turn; repeated rows are repeated turns. A NULL role or text is empty.
    ``conversations`` (``conv_id``) adds conversations without turns, which
    belong to the root. Without any conversation there is no row.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters
    of last turns that are stored once instead of once a conversation, summed over
    the subtree) and ends_sha256 (of the ids of conversations that end here).
    """
    paths = stored(_path_nodes(turns), "conversation-paths")
    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"))).distinct()
    nodes = paths.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    nodes = nodes.unionByName(root)
    children = nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("_node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, F.col("node") == F.col("_node"), "left").drop("_node").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("size")})
    nodes = stored(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("long")).drop("size"), "prefix-nodes")
    totals = subtree_totals(nodes, ["leaf", "saved"])
    silent = ids.join(paths.where("depth = 1").select(F.col("conv_id").alias("_id")), F.col("conv_id") == F.col("_id"), "left_anti")
    ends = paths.where("last").select("node", "conv_id").unionByName(silent.select(F.lit(ROOT).alias("node"), "conv_id"))
    above = nodes.select(F.col("node").alias("_above"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(totals, "node").join(_id_digests(ends), F.col("node") == F.col("end_node"), "left")
    out = out.join(above, F.col("parent") == F.col("_above"), "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("total_leaf").alias("n_leaves"),
        F.col("total_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
