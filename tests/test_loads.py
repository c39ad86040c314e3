"""Loads: keyed upsert laws, drift refusal, marks, incremental equals full for new keys, model run paths."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitloom.functions.identity import EMPTY_MARK
from profitloom.operators import load as L
from profitloom.operators.targets import PartitionedFolder
from profitloom.plans import loads
from profitloom.plans.fact import FACT_COLUMNS, build_fact
from profitloom.sources.tables import TXN, require_sources

from .conftest import spark_rows


def _target() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="profitloom-target-"), "fact")


def test_keyed_upsert_laws(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "txn_key string, v int")
    batch = spark.createDataFrame([("b", 20), ("b", 21), ("c", 30), (None, 40)], "txn_key string, v int")
    once = L.keyed_upsert(target, batch)
    assert spark_rows(once) == spark_rows(spark.createDataFrame(
        [("a", 1), (None, 3), ("b", 20), ("b", 21), ("c", 30), (None, 40)], "txn_key string, v int"))
    twice = L.keyed_upsert(once, batch)
    # Keys present in the batch are replaced again; NULL keys are appended each time.
    non_null = lambda df: spark_rows(df.where(F.col("txn_key").isNotNull()))
    assert non_null(twice) == non_null(once)


def test_drift_refused_and_target_unchanged(spark, data_root):
    tables = require_sources(spark, os.path.join(data_root, "sf0.001"))
    target = PartitionedFolder(spark, _target())
    fact = loads.full_build(spark, tables, target)
    before = fact.inputFiles()
    batch = fact.withColumn("note", F.lit("x")).drop("loaddate")
    with pytest.raises(L.SchemaDriftError):
        target.refresh(batch)
    assert target.read().inputFiles() == before
    diffs = {r.column_name: (r.target_type, r.batch_type) for r in L.schema_drift(spark, fact.schema, batch.schema).collect()}
    assert diffs == {"note": (None, "string"), "loaddate": ("timestamp_ntz", None)}


def test_marks_and_batches(spark, data_root):
    tables = require_sources(spark, os.path.join(data_root, "sf0.001"))
    fact = build_fact(tables, "2025-07-01 00:00:00")
    assert str(L.mark_of(fact)) == "2025-07-01 03:00:00"
    assert str(L.mark_of(fact.where(F.lit(False)))) == EMPTY_MARK
    batch = L.incremental_batch(tables.txns, "2025-07-01 03:00:00")
    assert batch.where(F.col("loaddate").isNull() | (F.col("loaddate") <= "2025-07-01 03:00:00")).count() == 0


def test_incremental_then_rerun_is_stable(spark, data_root):
    base = require_sources(spark, os.path.join(data_root, "sf0.001"))
    earlier = base.with_table(TXN, L.visible_at(base.raw(TXN), "2025-07-01 03:15:00", include_unstamped=False))
    target = _target()
    start = loads.full_build(spark, earlier, target, "2025-07-01 00:00:00")
    start = spark.createDataFrame(start.collect(), start.schema)  # the load replaces its files
    result = loads.incremental_load(spark, base, target)
    assert spark_rows(result) == spark_rows(PartitionedFolder(spark, target).read())
    new_keys = base.txns.where(F.col("loaddate") > "2025-07-01 03:00:00").select(F.col("id").alias("nid")).distinct()
    full = build_fact(base)
    cols = [c for c in FACT_COLUMNS if c not in ("id", "loaddate")]
    fresh = result.join(new_keys, F.col("txn_key") == F.col("nid"), "left_semi").select(*cols)
    expected = full.join(new_keys, F.col("txn_key") == F.col("nid"), "left_semi")
    assert spark_rows(fresh) == spark_rows(expected.select(*cols))
    kept = result.join(new_keys, F.col("txn_key") == F.col("nid"), "left_anti")
    assert spark_rows(kept) == spark_rows(start.join(new_keys, F.col("txn_key") == F.col("nid"), "left_anti"))
    # A second run at a later clock finds nothing after the new mark and leaves the rows as they were.
    before = spark_rows(result)
    again = loads.incremental_load(spark, base, target, "2026-03-02 00:00:00")
    assert spark_rows(again) == before


def test_model_run_chooses_full_build(spark, data_root):
    tables = require_sources(spark, os.path.join(data_root, "sf0.001"))
    target = _target()
    built = loads.model_run(spark, tables, target)
    assert built.count() == build_fact(tables).count()
    assert built.where(F.col("loaddate") != F.lit("2026-03-01 03:00:00").cast("timestamp_ntz")).count() == 0


def test_months_restated_after_closing(spark):
    """Two made-up months: one gains a late transaction, one loses a re-delivered one to the other month."""
    schema = "txn_key string, date_txn_created_key int, total_profit decimal(38,2)"
    then = spark.createDataFrame([("a", 20250131, Decimal(5)), ("a", 20250131, Decimal(2)), ("b", 20250201, Decimal(4)),
                                  ("n", None, Decimal(9))], schema)
    now = spark.createDataFrame([("a", 20250131, Decimal(5)), ("a", 20250131, Decimal(2)), ("b", 20250102, Decimal(3)),
                                 ("c", 20250401, Decimal(1))], schema)
    closings = loads.month_figures(then, 202501).union(loads.month_figures(then, 202502)).union(loads.month_figures(then, 202503))
    got = [tuple(r) for r in loads.restatement(now, closings).orderBy("year_month").collect()]
    assert got == [(202501, 1, 2, 7, 10, 3), (202502, 1, 0, 4, 0, -4), (202503, 0, 0, 0, 0, 0)]
