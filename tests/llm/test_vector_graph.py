"""Neighbour search against brute force: exact for small tables, high recall beyond."""

import numpy as np

from profitloom.llm.vector_graph import ORDERS, nearest_vectors, stretches


def expected(rows, every, n=10):
    out = set()
    for q, x in rows:
        if q % every == 0:
            near = sorted((float(np.sqrt(((np.float64(x) - np.float64(y)) ** 2).sum())), i) for i, y in rows if i != q)[:n]
            out |= {(q, k, i, round(d, 9)) for k, (d, i) in enumerate(near, 1)}
    return out


def found(df):
    return {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in df.collect()}


def test_small_table_with_odd_rows(spark):
    g = np.random.default_rng(1)
    rows = [(i, np.float32(g.normal(size=8)).tolist()) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(30)]
    odd = [(200, None), (201, [0.0] * 8), (202, [1.0, None] * 4), (203, [float("nan")] * 8), (204, [float("inf")] * 8), (205, [1.0]), (None, rows[0][1]), rows[5]]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, node int")
    assert found(nearest_vectors(frame, every=5)) == expected(rows, 5)
    assert nearest_vectors(frame.limit(0), every=5).count() == 0
    assert found(nearest_vectors(frame.where("vec_id < 4"), every=1)) == expected(rows[:4], 1)


def test_small_table_over_many_partitions(spark):
    g = np.random.default_rng(4)
    rows = [(i, np.float32(g.normal(size=8)).tolist()) for i in range(12)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert found(nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=4)) == expected(rows, 4)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stretches_are_equal_however_partitioned(spark):
    g = np.random.default_rng(5)
    rows = [(i, np.float32(g.normal(size=4)).tobytes()) for i in range(1000)]
    vectors = spark.createDataFrame(rows, "node long, vector binary").repartition(7)
    sizes = stretches(vectors, 1000, 4, np.float32).groupBy("stretch").agg({"node": "count"}).collect()
    assert len(sizes) == 3 * ORDERS and {n for _, n in sizes} == {333, 334}


def test_recall(spark):
    g = np.random.default_rng(2)
    centres = g.normal(size=(10, 32))
    rows = [(i, np.float32(centres[i % 10] + g.normal(size=32) * 0.6).tolist()) for i in range(4000)]
    got = found(nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=100))
    x = np.array([r[1] for r in rows], np.float64)
    hits = 0
    for q in range(0, 4000, 100):
        d = ((x - x[q]) ** 2).sum(1)
        d[q] = np.inf
        hits += len(set(np.argsort(d)[:10].tolist()) & {i for a, _, i, _ in got if a == q})
    assert hits >= 0.9 * 400


def test_outliers_and_close_copies(spark):
    g = np.random.default_rng(3)
    rows = [(i, np.float32(g.normal(size=8)).tolist()) for i in range(60)]
    rows += [(i, np.float32(rows[0][1] + g.normal(size=8) * 1e-5).tolist()) for i in range(60, 160)]
    rows += [(i, np.float32(g.normal(size=8) * 1e-12).tolist()) for i in range(160, 200)] + [(201, [1e30] + [0.0] * 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, want = ({(q, k, i) for q, k, i, _ in x} for x in (found(nearest_vectors(frame, every=5)), expected(rows, 5)))
    assert got == want
