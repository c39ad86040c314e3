"""Jobs that maintain the fact table: full build, incremental load, scheduled run, replay.

Every job takes the target as an argument: the path of a partitioned folder or
a ``CatalogTable``. Without one it uses ``<checkpoint dir>/profitloom/wallet_txn_fact``
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, LOAD_STAMP_OFFSET, new_run_id, parse_ts, row_digest
from ..operators import load as L
from ..operators.quality import conform, require_valid
from ..operators.targets import PartitionedFolder, Target
from ..session import work_dir
from ..sources.tables import TXN, SourceTables, require_sources
from .fact import FACT_SCHEMA, build_fact

RunTs = str | datetime

FACT_TABLE = "wallet_txn_fact"


def default_target(spark: SparkSession, name: str = FACT_TABLE) -> str:
    return os.path.join(work_dir(spark), "profitloom", name)


def fact_target(spark: SparkSession, target: str | Target) -> Target:
    return PartitionedFolder(spark, target) if isinstance(target, str) else target


def fact_rows(tables: SourceTables, run_ts: RunTs, run_id: str, txns: DataFrame | None = None,
              loaded_at: RunTs | None = None) -> DataFrame:
    """The fact rows of ``txns`` (default: all transactions) by creation day, checked against the output contract."""
    return conform(build_fact(tables, run_ts, txns=txns, run_id=run_id, loaded_at=loaded_at, by_day=True), FACT_SCHEMA)


def full_build(spark: SparkSession, tables: SourceTables, target: str | Target,
               run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Build the fact from every transaction row and publish it as the target's new content."""
    fact, run_id = fact_target(spark, target), new_run_id()
    fact.replace(fact_rows(tables, run_ts, run_id), run_id, by_day=True)
    return fact.read()


def guarded_publish(tables: SourceTables, rows: DataFrame, target: str | Target, by_day: bool = False) -> None:
    """Publish ``rows`` as the fact, but only if they meet its declared constraints.

    They are written and checked where no reader looks. With a NULL or repeated
    id or a key without its parent row, ``ConstraintError`` is raised and the
    target stays as it was. ``by_day`` tells that the rows of a day lie together,
    as they do when they are read from a stored fact.
    """
    fact_target(tables.spark, target).replace(rows, check=lambda written: require_valid(written, tables), by_day=by_day)


def incremental_load(spark: SparkSession, tables: SourceTables, target: str | Target,
                     run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Upsert the fact rows of transactions loaded after the target's high-water mark.

    With no target the job is a full build. The ledgers of the batch still
    cover the whole history, restricted to the batch's details ids. Only the
    creation days that hold old or new rows of the batch's transactions are
    written. A batch whose columns differ from the target's fails before that.
    """
    fact = fact_target(spark, target)
    if not fact.exists():
        return full_build(spark, tables, fact, run_ts)
    load_new_rows(tables, fact, run_ts)
    return fact.read()


def load_new_rows(tables: SourceTables, fact: Target, run_ts: RunTs) -> list[str] | None:
    """One incremental load of an existing target; returns the partitions that it wrote, if there are any."""
    run_id = new_run_id()
    batch = L.incremental_batch(tables.txns, L.mark_of(fact.read()))
    return fact.refresh(fact_rows(tables, run_ts, run_id, txns=batch), run_id=run_id, by_day=True)


def model_run(spark: SparkSession, tables: SourceTables, target: str | Target, run_ts: RunTs = DEFAULT_RUN_TS,
              full_refresh: bool = False) -> DataFrame:
    """The scheduled entry point: full build when the target is absent or a refresh is asked, else incremental."""
    fact = fact_target(spark, target)
    if full_refresh or not fact.exists():
        return full_build(spark, tables, fact, run_ts)
    return incremental_load(spark, tables, fact, run_ts)


# ----------------------------------------------------------------- entry points (spark, source_dir)


def fact_full_build(spark: SparkSession, source_dir: str, target: str | Target | None = None,
                    run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Build the fact from all twelve sources and replace the target's content with it."""
    tables = require_sources(spark, source_dir)
    return full_build(spark, tables, target or default_target(spark), run_ts)


def fact_incremental_load(spark: SparkSession, source_dir: str, target: str | Target | None = None,
                          run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Update the target with transactions loaded after its high-water mark."""
    tables = require_sources(spark, source_dir)
    return incremental_load(spark, tables, target or default_target(spark), run_ts)


def fact_model_run(spark: SparkSession, source_dir: str, target: str | Target | None = None,
                   run_ts: RunTs = DEFAULT_RUN_TS, full_refresh: bool = False) -> DataFrame:
    tables = require_sources(spark, source_dir)
    return model_run(spark, tables, target or default_target(spark), run_ts, full_refresh)


def monthly_load_times(first: str = "2025-02-01 03:00:00", runs: int = 12) -> list[datetime]:
    """Load stamps at 03:00 on the first day of consecutive months."""
    start = parse_ts(first)
    out = []
    for i in range(runs):
        month = start.month - 1 + i
        out.append(start.replace(year=start.year + month // 12, month=month % 12 + 1))
    return out


def replayed(spark: SparkSession, base: SourceTables, target: str | Target,
             load_times: list[datetime] | None = None) -> Iterator[DataFrame]:
    """The fact after each scheduled run over the feed as it stood at that run.

    Run i stamps ``load_times[i]`` (its UTC clock is three hours earlier) and
    sees the rows loaded by then plus rows without a load time. The first run
    is a full build, later runs are incremental; each publishes before the next.
    """
    for i, stamp in enumerate(load_times or monthly_load_times()):
        tables = base.with_table(TXN, L.visible_at(base.raw(TXN), stamp, include_unstamped=True))
        yield (incremental_load if i else full_build)(spark, tables, target, stamp - LOAD_STAMP_OFFSET)


def fact_load_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve monthly scheduled loads replayed from February 2025; the final fact."""
    target = default_target(spark, f"replay-{new_run_id()}")
    *_, fact = replayed(spark, require_sources(spark, source_dir), target)
    return fact


# ----------------------------------------------------------------- closed months


def month_figures(fact: DataFrame, year_month: int) -> DataFrame:
    """Transactions and profit of the fact rows created in one month (yyyymm); reads only that month's days."""
    rows = fact.where(F.col("date_txn_created_key").between(year_month * 100, year_month * 100 + 99))
    return rows.agg(
        F.count_distinct("txn_key").alias("transactions"),
        F.coalesce(F.sum("total_profit"), F.lit(0)).cast("decimal(38,2)").alias("profit"),
    ).select(F.lit(year_month).alias("year_month"), "transactions", "profit")


def restatement(fact: DataFrame, closings: DataFrame) -> DataFrame:
    """How each closed month's figures differ in today's fact; ``closings`` holds its ``month_figures`` at closing."""
    month = (F.col("date_txn_created_key") / 100).cast("int")
    today = fact.groupBy(month.alias("year_month")).agg(
        F.count_distinct("txn_key").alias("final_transactions"), F.sum("total_profit").alias("final_profit"))
    profit = F.coalesce("final_profit", F.lit(0)).cast("decimal(38,2)")
    return closings.join(today, "year_month", "left").select(
        "year_month",
        F.col("transactions").alias("closed_transactions"),
        F.coalesce("final_transactions", F.lit(0)).cast("bigint").alias("final_transactions"),
        F.col("profit").alias("closed_profit"),
        profit.alias("final_profit"),
        (profit - F.col("profit")).cast("decimal(38,2)").alias("restatement"),
    )


def monthly_profit_restatement(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Replay a year of monthly loads, note each month's figures as it closes, and compare them with a final load."""
    tables = require_sources(spark, source_dir)
    target = default_target(spark, f"restated-{new_run_id()}")
    for i, fact in enumerate(replayed(spark, tables, target)):
        month_figures(fact, 202501 + i).write.mode("append").parquet(f"{target}-closings")
    return restatement(incremental_load(spark, tables, target, run_ts), spark.read.parquet(f"{target}-closings"))


def fact_contract_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-build fact checked against the 20-column contract and emitted in contract order."""
    return conform(build_fact(SourceTables(spark, source_dir)), FACT_SCHEMA)


def row_identity(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Surrogate id and run stamp of every row of one full build."""
    return build_fact(SourceTables(spark, source_dir), run_ts).select("txn_key", "id", "loaddate")


def fact_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Transaction keys whose rows (ignoring id and loaddate) differ between two facts, as multisets.

    Each row is sent as its key and a digest of all its values, in a single
    shuffle by key.
    """
    digest = row_digest([c for c, _ in FACT_SCHEMA if c not in ("id", "loaddate")]).alias("row")
    tagged = a.select("txn_key", digest, F.lit(1).alias("na"), F.lit(0).alias("nb")).unionByName(
        b.select("txn_key", digest, F.lit(0).alias("na"), F.lit(1).alias("nb"))
    )
    per_row = tagged.repartition("txn_key").groupBy("txn_key", "row").agg(F.sum("na").alias("na"), F.sum("nb").alias("nb"))
    per_key = per_row.groupBy("txn_key").agg(
        F.sum("na").alias("incremental_rows"),
        F.sum("nb").alias("full_rows"),
        F.max((F.col("na") != F.col("nb")).cast("int")).alias("differs"),
    )
    return per_key.where(F.col("differs") == 1).select(
        "txn_key",
        F.col("incremental_rows").cast("bigint").alias("incremental_rows"),
        F.col("full_rows").cast("bigint").alias("full_rows"),
    )


def unloaded_ids(txns: DataFrame, fact: DataFrame) -> DataFrame:
    """Source transaction ids with no fact row: rows per id and how many lack a load time."""
    keys = fact.select(F.col("txn_key").alias("f_key")).distinct()
    per_id = txns.groupBy(F.col("id").alias("txn_key")).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("loaddate").isNull(), F.lit(1))).alias("null_loaddate_rows"),
    )
    return per_id.join(keys, F.col("txn_key") == F.col("f_key"), "left_anti")

