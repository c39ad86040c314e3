"""Approximate nearest neighbours on a neighbour graph built by NN-descent.

Vectors, equal ones counted once, first meet in short stretches of a few random
orders, which gives every vector some near neighbours. Then rounds of
neighbours of neighbours follow: each vector's neighbours, in either direction,
are gathered by a join and compared with each other, and a pair that beats the
worst neighbour of one of them replaces it. Queries walk the graph greedily:
again and again the nearest vectors seen so far add their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from .frames import stored

#: Neighbours a vector keeps, and how many that name it join a comparison.
DEGREE, REVERSE = 30, 20
#: Random orders and the least length of their stretches; they end the search for first neighbours.
ORDERS, STRETCH = 6, 256
#: Rounds end when fewer than this share of all neighbours changes.
MOST_ROUNDS, LEAST_CHANGE = 6, 0.02
#: Vectors a query remembers, those it extends in a step, and its steps.
REMEMBERED, EXTENDED, HOPS = 300, 60, 5


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A binary column of equally long vectors, stored as ``kind``, as rows of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def distances(a: np.ndarray) -> np.ndarray:
    """All squared distances between the rows, infinite from a row to itself."""
    square = (a * a).sum(1)
    d = np.maximum(square[:, None] + square - 2 * a @ a.T, 0)
    np.fill_diagonal(d, np.inf)
    return d


def nearest(edges: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` nearest distinct partners of each ``by``."""
    edges = edges.groupBy(by, "near").agg(F.min("far").alias("far"))
    return edges.withColumn("_n", F.row_number().over(Window.partitionBy(by).orderBy("far", "near"))).where(F.col("_n") <= n).drop("_n")


def stretches(vectors: DataFrame, count: int, dimensions: int, kind: type) -> DataFrame:
    """(node, stretch): each vector's place in every random order, cut into equal stretches however Spark partitions it."""
    bits = max(0, int(np.log2(max(1, count) / STRETCH)) + 1)
    planes = np.random.default_rng(23).normal(size=(ORDERS, bits + 1, dimensions))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column("vector"), kind)
            for order in range(ORDERS):
                at = x @ planes[order].T
                code = ((at[:, :-1] > 0) << np.arange(bits)).sum(1)
                yield pa.RecordBatch.from_arrays([b.column("node"), pa.array(np.full(len(x), order)), pa.array(code.astype(np.int64)), pa.array(at[:, -1])], ["node", "order", "code", "at"])

    place = ["order", "code", "at", "node"]
    ordered = vectors.select("node", "vector").mapInArrow(placed, "node long, order long, code long, at double")
    ordered = ordered.repartitionByRange(*place).sortWithinPartitions(*place).select("node", F.monotonically_increasing_id().alias("row"))
    # A row's number is its partition in the upper bits and its place there in the lower 33.
    ordered = stored(ordered.select("node", F.shiftright("row", 33).alias("part"), F.expr("row & 8589934591").alias("row")), "orders")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    each = max(1, count // STRETCH)
    return ordered.join(F.broadcast(begins), "part").select("node", F.expr(f"(begin + row) div {max(1, count)} * {each} + (begin + row) % {max(1, count)} * {each} div {max(1, count)}").alias("stretch"))


def first_neighbours(vectors: DataFrame, count: int, dimensions: int, kind: type) -> DataFrame:
    """Each vector's nearest ones among those of its stretches, which hold fewer than 2 * STRETCH vectors."""

    def compared(part: pa.Table) -> pa.Table:
        node, d = part.column("node").to_numpy(), distances(matrix(part.column("vector"), kind))
        k = min(DEGREE, len(node) - 1)
        best = np.argsort(d, axis=1, kind="stable")[:, :k]
        return pa.table({"node": np.repeat(node, k), "near": node[best].ravel(), "far": np.take_along_axis(d, best, 1).ravel()})

    members = stretches(vectors, count, dimensions, kind).join(vectors.select("node", "vector"), "node")
    return nearest(members.groupBy("stretch").applyInArrow(compared, "node long, near long, far double"), "node", DEGREE)


def better_pairs(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """Of each gathered neighbourhood, the pairs nearer than the worst neighbour of their first vector."""
    for b in batches:
        lists = b.column("around")
        at, all_of = lists.offsets.to_numpy(), lists.flatten()
        at = at - at[0]
        node, worst, vector = (all_of.field(i) for i in range(3))
        node, worst, x = node.to_numpy(), worst.to_numpy(), matrix(vector, kind)
        out = []
        for i, j in zip(at[:-1], at[1:], strict=True):
            d = distances(x[i:j])
            a, c = np.nonzero(d < worst[i:j, None])
            out.append((node[i + a], node[i + c], d[a, c]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["node", "near", "far"])


def neighbour_graph(vectors: DataFrame, count: int, dimensions: int, kind: type) -> DataFrame:
    """(node, near, far): each vector's nearest neighbours found, with squared distances."""
    graph = stored(first_neighbours(vectors, count, dimensions, kind), "graph")
    for _ in range(MOST_ROUNDS):
        worst = graph.groupBy("node").agg(F.when(F.count("*") < DEGREE, F.lit(float("inf"))).otherwise(F.max("far")).alias("worst"))
        member = vectors.select("node", "vector").join(worst, "node", "left").select("node", F.coalesce("worst", F.lit(float("inf"))).alias("worst"), "vector")
        back = graph.select(F.col("near").alias("centre"), "node", "far").withColumn("_n", F.row_number().over(Window.partitionBy("centre").orderBy("far", "node"))).where(F.col("_n") <= REVERSE)
        around = graph.select(F.col("node").alias("centre"), F.col("near").alias("node")).union(back.select("centre", "node")).distinct()
        gathered = around.join(member, "node").groupBy("centre").agg(F.collect_list(F.struct("node", "worst", "vector")).alias("around"))
        found = gathered.select("around").mapInArrow(partial(better_pairs, kind=kind), "node long, near long, far double")
        better = stored(nearest(graph.union(found), "node", DEGREE), "graph")
        changed = better.join(graph, ["node", "near"], "left_anti").count()
        graph = better
        if changed <= LEAST_CHANGE * DEGREE * count:
            break
    return graph


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared."""
    x = F.col("embedding")
    fine = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False))).select("vec_id", x.cast("array<double>").alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_vectors(vectors: DataFrame, every: int, n: int = 10) -> DataFrame:
    """For each ``vec_id`` divisible by ``every``: its ``n`` nearest others found, by Euclidean distance.

    Returns query_id, rank, vec_id and score, ties to smaller ids. Reads
    ``vec_id`` and ``embedding``. Vectors that are NULL, zero or hold NULL or
    non-finite numbers take no part, nor do those whose length isn't the most
    frequent one. Of rows that repeat an id the smallest vector counts.
    """
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = sizes.d if sizes else 1
    # Single precision holds columns of floats exactly, at half the size.
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("vector").flatten().to_numpy().reshape(-1, dimensions).astype(kind)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "vector"])

    rows = rows.where(F.size("vector") == dimensions).mapInArrow(packed, "vec_id long, vector binary")
    rows = stored(rows.withColumn("key", F.xxhash64("vector")), "vectors")
    nodes = stored(rows.groupBy("key").agg(F.min("vec_id").alias("node"), F.min("vector").alias("vector")), "nodes")
    count = nodes.count()
    graph = neighbour_graph(nodes, count, dimensions, kind)
    # Of equal vectors a query can only need the smallest ids; two steps spread a frequent vector over tasks.
    spread = Window.partitionBy("key", F.pmod("vec_id", F.lit(997))).orderBy("vec_id")
    members = rows.select("key", "vec_id").withColumn("_n", F.row_number().over(spread)).where(F.col("_n") <= n + 1)
    members = members.withColumn("_n", F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))).where(F.col("_n") <= n + 1).drop("_n")
    members = stored(members.join(nodes.select("key", "node"), "key").select("node", "vec_id"), "members")

    queries = stored(rows.where(F.col("vec_id") % every == 0).join(nodes.select("key", "node"), "key").select(F.col("vec_id").alias("query_id"), rows.vector, "node"), "queries")
    links = stored(graph.select("node", "near").union(graph.select("near", "node")).distinct(), "links")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            gap = matrix(b.column("query"), kind) - matrix(b.column("vector"), kind)
            yield pa.RecordBatch.from_arrays([b.column("query_id"), b.column("node"), pa.array(np.sqrt((gap * gap).sum(1)))], ["query_id", "node", "score"])

    def scored(pairs: DataFrame) -> DataFrame:
        """Exact distances of (query_id, node) pairs."""
        both = pairs.join(queries.select("query_id", F.col("vector").alias("query")), "query_id").join(nodes.select("node", "vector"), "node")
        return both.select("query_id", "query", "node", "vector").mapInArrow(measured, "query_id long, node long, score double")

    by_score = Window.partitionBy("query_id").orderBy("score", "node")
    seen = stored(scored(queries.select("query_id", "node")).withColumn("extended", F.lit(False)), "seen")
    for _ in range(HOPS):
        turn = Window.partitionBy("query_id", "extended").orderBy("score", "node")
        chosen = seen.withColumn("now", ~F.col("extended") & (F.row_number().over(turn) <= EXTENDED))
        new = chosen.where("now").select("query_id", "node").join(links, "node").select("query_id", F.col("near").alias("node")).distinct().join(seen.select("query_id", "node"), ["query_id", "node"], "left_anti")
        seen = chosen.select("query_id", "node", "score", (F.col("extended") | F.col("now")).alias("extended")).union(scored(new).withColumn("extended", F.lit(False)))
        seen = stored(seen.withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= REMEMBERED).drop("_n"), "seen")
    found = seen.withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= n + 1).join(members, "node").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")
