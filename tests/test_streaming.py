"""Streams end equal to the batch jobs and survive a restart without double counting."""

from __future__ import annotations

import os
import tempfile
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from profitloom.plans.fact import FACT_COLUMNS, build_fact
from profitloom.sources.tables import SourceTables
from profitloom.streaming import jobs

from .conftest import spark_rows


def test_hourly_billable_equals_batch(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    home = tempfile.mkdtemp(prefix="profitloom-stream-")
    got = jobs.streaming_hourly_billable(spark, source_dir, home)
    expected = jobs.hourly_billable_stream(SourceTables(spark, source_dir).txns)
    assert spark_rows(got) == spark_rows(expected)
    # Restarting on the same checkpoint adds nothing.
    again = jobs.streaming_hourly_billable(spark, source_dir, home)
    assert spark_rows(again) == spark_rows(expected)


def test_quarantine_restart_gives_each_row_once(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    home = tempfile.mkdtemp(prefix="profitloom-stream-")
    first = spark_rows(jobs.streaming_quarantine(spark, source_dir, home))
    second = spark_rows(jobs.streaming_quarantine(spark, source_dir, home))
    assert first == second
    txns = SourceTables(spark, source_dir).txns
    expected = jobs.with_reasons(txns).select("id", F.explode("reasons").alias("reason"), "loaddate")
    assert first == spark_rows(expected)


def test_fact_stream_equals_full_build(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    begin = datetime.now(UTC).replace(tzinfo=None)
    got = jobs.streaming_fact_upsert(spark, source_dir, tempfile.mkdtemp(prefix="profitloom-stream-"))
    low, high = got.agg(F.min("loaddate"), F.max("loaddate")).first()
    assert begin <= low - timedelta(hours=3) and high - timedelta(hours=3) <= datetime.now(UTC).replace(tzinfo=None)
    cols = [c for c in FACT_COLUMNS if c not in ("id", "loaddate")]
    assert spark_rows(got.select(*cols)) == spark_rows(build_fact(SourceTables(spark, source_dir)).select(*cols))


def test_replayed_batch_keeps_its_time(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="profitloom-stream-"), "times")
    first, second = jobs.batch_time(spark, folder, 0), jobs.batch_time(spark, folder, 1)
    assert first < second and jobs.batch_time(spark, folder, 0) == first


def test_small_files_share_a_micro_batch(spark, data_root):
    """A feed of many small files updates the table once, not once for each file."""
    folder = tempfile.mkdtemp(prefix="profitloom-feed-")
    txns = spark.read.parquet(os.path.join(data_root, "sf0.001", "wallet_txns.parquet"))
    txns.repartition(6).write.parquet(os.path.join(folder, "wallet_txns.parquet"))
    home = tempfile.mkdtemp(prefix="profitloom-stream-")
    got = jobs.streaming_hourly_billable(spark, folder, home)
    assert spark_rows(got) == spark_rows(jobs.hourly_billable_stream(SourceTables(spark, folder).txns))
    assert len(os.listdir(os.path.join(home, "table"))) == 1
