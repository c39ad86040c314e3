"""Lookups equal plain left joins and spread their rows, with NULL keys and hot keys present."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from profitloom.functions.identity import row_digest
from profitloom.operators import skew
from profitloom.operators.load import keyed_upsert
from profitloom.operators.measures import attach_ledgers
from profitloom.operators.skew import left_lookup
from profitloom.plans import corrections, diagnostics, reports
from profitloom.plans.fact import build_fact
from profitloom.sources.tables import SourceTables
from profitloom.streaming.jobs import hourly_billable_stream

from .conftest import spark_rows


def test_left_lookup_matches_plain_join(spark):
    # Made-up rows: key 'h' is hot, one key is NULL, one key has two dimension rows, one has none.
    big = spark.createDataFrame(
        [(i, "h") for i in range(50)] + [(100, None), (101, "x"), (102, "y"), (103, "y"), (104, "z")],
        "rid int, k string",
    )
    dim = spark.createDataFrame([("h", 1), ("x", 2), ("x", 3), ("y", 4)], "dk string, v int")
    salted = left_lookup(big, dim, [("k", "dk")])
    plain = big.join(dim, F.col("k") == F.col("dk"), "left")
    assert spark_rows(salted.select("rid", "k", "dk", "v")) == spark_rows(plain.select("rid", "k", "dk", "v"))


SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


@pytest.fixture
def splitting(spark):
    """A session that splits skewed partitions of a few KB already."""
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_key_is_split_over_tasks(splitting):
    """Nine of ten rows have one key, and several tasks join them."""
    rows = splitting.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 10 > 0, 7, id) AS k", "sha2(string(id), 256) AS filler")
    dim = splitting.range(60_000).selectExpr("id AS dk", "id * 2 AS v")
    found = left_lookup(rows, dim, [("k", "dk")]).select("k", "v", "filler", F.spark_partition_id().alias("task"))
    tasks = Counter(r.task for r in found.collect() if r.k == 7 and r.v == 14)
    assert sum(tasks.values()) == 54_000 and len(tasks) >= 4


def test_fact_with_split_keys_is_unchanged(splitting, data_root):
    """The biller wallet and clients are split over tasks; without adaptive execution nothing is."""
    source_dir = os.path.join(data_root, "sf0.01")
    split = spark_rows(reports.daily_profit(splitting, source_dir))
    splitting.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert split and split == spark_rows(reports.daily_profit(splitting, source_dir))
    finally:
        splitting.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_cartesian_or_python_in_fact_plan(spark, data_root):
    import contextlib
    import io

    from profitloom.plans.fact import build_fact
    from profitloom.sources.tables import SourceTables

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        build_fact(SourceTables(spark, os.path.join(data_root, "sf0.001"))).explain("formatted")
    plan = buf.getvalue()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "PushedFilters" in plan


def test_null_keys_spread_over_partitions(spark):
    """Rows without a key must not meet in one task, neither in lookups nor when ledgers are attached."""
    rows = spark.range(4000).selectExpr("id", "CASE WHEN id % 4 = 0 THEN id END AS txndetailsid")
    dim = spark.range(4000).selectExpr("id AS k", "id * 2 AS v")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = left_lookup(rows, dim, [("txndetailsid", "k")])
        sizes = found.where("txndetailsid IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert found.where("v IS NOT NULL").count() == 1000
        costs = dim.selectExpr("k AS c_dk", "v AS c_before", "v AS c_after")
        revenues = dim.selectExpr("k AS v_dk", "v AS v_before", "v AS v_after")
        attached = attach_ledgers(rows, costs, revenues).where("txndetailsid IS NULL")
        more = attached.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for counts in (sizes, more):
        assert len(counts) >= 8 and max(r["count"] for r in counts) < 1000


def test_hourly_volume_has_wall_clock_hours(spark, data_root):
    txns = spark.read.parquet(f"{data_root}/sf0.001/wallet_txns.parquet")
    assert dict(hourly_billable_stream(txns).dtypes)["window_start"] == "timestamp_ntz"


def test_digest_tells_rows_apart_as_a_comparison_does(spark):
    """NULL differs from text, a value from its neighbour's, microseconds count, and -0.0 equals 0.0."""
    pairs = [("a", None), (None, "a"), ("a,", "b"), ("a", ",b"), ("null", "x"), (None, "x")]
    texts = spark.createDataFrame(pairs, "x string, y string")
    assert texts.select(row_digest(["x", "y"])).distinct().count() == len(pairs)
    other = spark.sql("SELECT timestamp_ntz'2025-01-01 00:00:00.000001' AS at, -0D AS amount UNION ALL "
                      "SELECT timestamp_ntz'2025-01-01 00:00:00.000002', 0D UNION ALL "
                      "SELECT timestamp_ntz'2025-01-01 00:00:00.000002', double('-0.0')")
    assert other.select(row_digest(["at", "amount"])).distinct().count() == 2


def test_fact_sends_each_ledger_row_as_a_digest(spark, data_root):
    """The distinct of the ledgers compares digests, not all columns of the transactions."""
    plan = build_plan(spark, data_root)
    grouped = [line for line in plan.splitlines() if "HashAggregate" in line and "_row" in line]
    assert grouped and not any("transactionreference" in line for line in grouped)


def test_transactions_are_not_shuffled_for_small_dimensions(splitting, data_root):
    """Wallets, staff and clients that fit into every task come to the transactions, whatever Spark estimates."""
    shuffles = [line for line in build_plan(splitting, data_root).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any(key in line for line in shuffles for key in ("walletdetailsid", "w_walletnumber", "client_ref"))


def build_plan(spark, data_root) -> str:
    fact = build_fact(SourceTables(spark, os.path.join(data_root, "sf0.001")))
    return fact._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def many_keys(monkeypatch):
    """Ten keys are already too many for every task."""
    monkeypatch.setattr(skew, "FEW_KEYS", 9)


def test_many_keys_still_filter_where_rows_are_read(spark, many_keys):
    """A batch of many keys must not price the whole history again."""
    rows = spark.range(20_000).selectExpr("IF(id % 100 = 0, NULL, concat('k', id)) AS k", "id")
    keys = spark.range(0, 60_000, 4).selectExpr("IF(id % 8 = 0, NULL, concat('k', id)) AS k")
    wanted = [r.id for r in rows.collect() if r.k is not None and r.id % 8 == 4]
    assert sorted(r.id for r in skew.having(rows, "k", keys).collect()) == wanted
    near = {r.id for r in skew.having(rows, "k", keys, exact=False).collect()}
    assert near >= set(wanted) and len(near) < 1.1 * len(wanted)
    kept, moved = skew.lacking(rows, "k", keys)
    stay = [r.id for r in kept.collect()]
    assert sorted(stay + [r.id for r in moved.collect()]) == sorted(set(range(20_000)) - set(wanted))
    assert len(stay) > 0.9 * (20_000 - len(wanted))


def test_ledgers_are_shuffled_once(splitting, data_root):
    """The distinct of a ledger leaves its rows where the transactions meet them."""
    shuffles = [line for line in build_plan(splitting, data_root).splitlines() if "Exchange hashpartitioning" in line]
    for ledger in ("c_dk", "v_dk"):
        assert len([line for line in shuffles if ledger in line]) == 1


def test_upsert_leaves_the_target_rows_where_they_are(splitting):
    """Keys that come to the rows spare a shuffle of the whole target, whatever Spark estimates."""
    target = splitting.range(1000).selectExpr("concat('k', id) AS txn_key", "id AS v")
    batch = splitting.range(999, 1100).selectExpr("concat('k', id) AS txn_key", "-id AS v")
    merged = keyed_upsert(target, batch)
    assert "SortMergeJoin" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.count() == 1100 and merged.where("v = 999").isEmpty()


def plan_of(rows) -> list[str]:
    return rows._jdf.queryExecution().executedPlan().toString().splitlines()


def test_pending_transactions_are_chosen_where_they_are_read(splitting, data_root):
    """The fact of a few pending transactions doesn't shuffle all others."""
    plan = plan_of(reports.pending_advice_exposure(splitting, os.path.join(data_root, "sf0.001")))
    assert not any("SortMergeJoin" in line and "LeftSemi" in line for line in plan)


def test_fanout_counts_ledger_rows_by_their_digests(splitting, data_root):
    plan = plan_of(diagnostics.fanout_transactions(splitting, os.path.join(data_root, "sf0.001")))
    assert not any("Aggregate" in line and "transactionreference" in line for line in plan)


def test_deletions_leave_the_history_where_it_is_read(splitting, data_root):
    class Unchanged:
        def refresh(self, *args, **kwargs):
            pass

    tables = SourceTables(splitting, os.path.join(data_root, "sf0.001"))
    deleted = tables.txns.where("id LIKE '%7'")
    remaining = corrections.remove_deleted(tables, deleted, Unchanged()).txns
    assert not any("SortMergeJoin" in line for line in plan_of(remaining))
    assert remaining.count() == tables.txns.count() - deleted.count()
