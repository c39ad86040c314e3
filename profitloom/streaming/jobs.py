"""Structured Streaming jobs over the transaction feed.

Each job keeps its progress in a checkpoint folder, so stopping and restarting
it resumes where it stopped without losing or repeating rows: file sinks are
exactly-once by their own commit log, and ``foreachBatch`` sinks write per
batch id so that a replayed batch overwrites its own earlier output.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, new_run_id
from ..operators import load as L
from ..operators.filters import is_billable
from ..operators.targets import PartitionedFolder
from ..plans.loads import fact_rows
from ..sources.tables import TXN, TXN_COLUMN_NAMES, SourceTables
from .feed import stream_home, txn_stream


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ hourly billable volume


def hourly_billable_stream(txns: DataFrame) -> DataFrame:
    """Billable rows, amount and service fees per creation hour and type.

    No watermark: a late row still updates its hour. The state holds one row
    per (hour, type), which grows with the calendar, not with the feed.
    """
    return (
        txns.where(is_billable())
        .groupBy(F.date_trunc("hour", "transaction_createdat_local").cast("timestamp_ntz").alias("window_start"), "txntype")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("amount").alias("amount_total"),
            F.sum("service_fees").cast("decimal(38,6)").alias("service_fees_total"),
        )
    )


def streaming_hourly_billable(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Keep hourly billable volume per type up to date from the feed; returns the table after the feed."""
    home = home or stream_home(spark, f"hourly_billable-{new_run_id()}")
    target = os.path.join(home, "table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete output: each batch carries the whole (bounded) table.
        L.publish(batch, target, f"batch{batch_id:012d}")

    query = (
        hourly_billable_stream(txn_stream(spark, source_dir))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(home, "checkpoint"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return L.read_target(spark, target)


# ------------------------------------------------------------------ quarantine

QUARANTINE_CHECKS = [
    ("null_txndetailsid", "txndetailsid"),
    ("null_loaddate", "loaddate"),
    ("null_txntype", "txntype"),
]


def with_reasons(txns: DataFrame) -> DataFrame:
    reasons = F.array_compact(
        F.array(*[F.when(F.col(col).isNull(), F.lit(reason)) for reason, col in QUARANTINE_CHECKS])
    )
    return txns.withColumn("reasons", reasons)


def streaming_quarantine(spark: SparkSession, source_dir: str, home: str | None = None) -> DataFrame:
    """Split the feed into clean rows and quarantined rows with reasons; returns (id, reason, loaddate)."""
    home = home or stream_home(spark, f"quarantine-{new_run_id()}")
    checked = with_reasons(txn_stream(spark, source_dir))
    clean = checked.where(F.size("reasons") == 0).select(*TXN_COLUMN_NAMES)
    held = checked.where(F.size("reasons") > 0).select(*TXN_COLUMN_NAMES, F.explode("reasons").alias("reason"))
    queries = []
    for name, df in (("clean", clean), ("quarantine", held)):
        queries.append(
            df.writeStream.format("parquet")
            .option("path", os.path.join(home, name))
            .option("checkpointLocation", os.path.join(home, f"{name}_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        _run_to_end(q)
    return spark.read.parquet(os.path.join(home, "quarantine")).select("id", "reason", "loaddate")


# ------------------------------------------------------------------ fact upsert


def batch_time(spark: SparkSession, folder: str, batch_id: int) -> datetime:
    """The UTC time at which a micro-batch first ran; a replay of the batch gets the same."""
    now = datetime.now(UTC).replace(tzinfo=None)
    spark.createDataFrame([(batch_id, now)], "batch_id long, started timestamp_ntz").write.mode("append").parquet(folder)
    return spark.read.parquet(folder).where(F.col("batch_id") == batch_id).agg(F.min("started")).first()[0]


def streaming_fact_upsert(spark: SparkSession, source_dir: str, home: str | None = None,
                          run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Maintain the fact from the feed: each micro-batch recomputes the keys it touches and upserts them.

    Arriving rows are first appended to a ``seen`` table (per batch id, so a
    replayed batch rewrites the same files). The keys to recompute are the ids
    in the batch and every seen id sharing a details id with the batch; their
    fact rows are rebuilt from all seen rows and replace the old ones by
    ``txn_key``, in the creation days that hold any of them. ``loaddate`` tells when the micro-batch that wrote a row ran;
    ``run_ts`` only closes open price periods.
    """
    home = home or stream_home(spark, f"fact_upsert-{new_run_id()}")
    seen_dir = os.path.join(home, "seen")
    fact = PartitionedFolder(spark, os.path.join(home, "fact"))
    static = SourceTables(spark, source_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(seen_dir, f"batch={batch_id:012d}"))
        seen = spark.read.parquet(seen_dir).select(*TXN_COLUMN_NAMES)
        arrived = spark.read.parquet(os.path.join(seen_dir, f"batch={batch_id:012d}"))
        dks = arrived.where(F.col("txndetailsid").isNotNull()).select(F.col("txndetailsid").alias("_dk")).distinct()
        ids = arrived.select(F.col("id").alias("_id")).unionByName(
            seen.join(dks, F.col("txndetailsid") == F.col("_dk"), "left_semi").select(F.col("id").alias("_id"))
        ).distinct()
        tables = static.with_table(TXN, seen)
        # The first batch holds all that was seen.
        affected = seen.join(ids, F.col("id") == F.col("_id"), "left_semi") if fact.exists() else None
        started = batch_time(spark, os.path.join(home, "batch_times"), batch_id)
        fresh = fact_rows(tables, run_ts, new_run_id(), txns=affected, loaded_at=started)
        if fact.exists():
            fact.refresh(fresh, by_day=True)
        else:
            fact.replace(fresh, by_day=True)

    query = (
        txn_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", os.path.join(home, "checkpoint"))
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return fact.read()
