"""Parts of a load: high-water mark, incremental batch, keyed upsert, drift check, snapshots.

Small tables that are always rewritten whole are folders of snapshots. Each run
writes a complete new one, ``snapshot=<millis>-<run id>``, next to the previous
ones; Spark's output committer writes ``_SUCCESS`` only after every file is in
place, and readers take the newest snapshot that has it. The fact itself is
kept by ``operators.targets``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.identity import EMPTY_MARK, ts_literal
from ..session import work_dir
from .skew import having, lacking

SNAPSHOT_PREFIX = "snapshot="
SUCCESS_MARKER = "_SUCCESS"

# Most of a fact row are ids in hexadecimal digits, which zstd stores in about half their length.
COMPRESSION = "zstd"


class SchemaDriftError(ValueError):
    """The batch's columns differ from the target's; nothing was written."""


# ------------------------------------------------------------------ snapshots


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def published_snapshot(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed snapshot of ``target``, or None when the table does not exist."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                names.append(name)
    if not names:
        return None
    return f"{target.rstrip('/')}/{max(names)}"


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The published content of ``target``, or None when it does not exist."""
    snap = published_snapshot(spark, target)
    return None if snap is None else spark.read.parquet(snap)


def publish(df: DataFrame, target: str, run_id: str | None = None) -> str:
    """Write ``df`` as the new snapshot of ``target`` and return its path.

    The snapshot becomes visible only when the write has committed.
    """
    name = f"{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{run_id or uuid.uuid4().hex}"
    path = f"{target.rstrip('/')}/{name}"
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return path


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once and read from Parquet files, which go when the block ends."""
    spark = rows.sparkSession
    path = f"{work_dir(spark)}/profitloom/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, folder = _fs(spark, path)
        fs.delete(folder, True)  # written by this very call


# ------------------------------------------------------------------ marks and batches


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: the greatest loaddate of the fact, or 1900-01-01 when it has none."""
    return fact.agg(F.coalesce(F.max("loaddate"), ts_literal(EMPTY_MARK)).alias("mark"))


def mark_of(fact: DataFrame) -> datetime:
    """The high-water mark as a driver value (one scalar), so that the batch filter is a literal."""
    return high_water_mark(fact).collect()[0]["mark"]


def incremental_batch(txns: DataFrame, mark: datetime | str | None) -> DataFrame:
    """Rows loaded strictly after ``mark``; ``None`` (no target) keeps every row.

    The mark is a literal, so the filter reaches the Parquet scan (and prunes
    partitions when the source is partitioned by load time).
    """
    if mark is None:
        return txns
    return txns.where(F.col("loaddate") > ts_literal(mark))


def visible_at(txns: DataFrame, until: datetime | str, include_unstamped: bool) -> DataFrame:
    """The feed as it stood at load time ``until``: rows loaded by then (and optionally those without a load time)."""
    seen = F.col("loaddate") <= ts_literal(until)
    if include_unstamped:
        seen = seen | F.col("loaddate").isNull()
    return txns.where(seen)


# ------------------------------------------------------------------ upsert and drift


def keyed_upsert(target: DataFrame, batch: DataFrame, key: str = "txn_key") -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row (columns matched by name).

    A NULL key in the batch replaces nothing; all batch rows of a key are kept.
    Only keys that the target holds are looked for in its rows, as most of a batch are new.
    The batch is read several times, so it should be stored.
    """
    batch = batch.select(*target.columns)
    kept, moved = lacking(target, key, having(target.select(key), key, batch.select(key)))
    return (kept if moved is None else kept.unionByName(moved)).unionByName(batch)


def schema_differences(target: StructType, batch: StructType) -> list[tuple[str, str | None, str | None]]:
    """(column, target type, batch type) for each column whose presence or type differs; order ignored."""
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.fields}
    names = list(t) + [n for n in b if n not in t]
    return [(n, t.get(n), b.get(n)) for n in names if t.get(n) != b.get(n)]


def schema_drift(spark: SparkSession, target: StructType, batch: StructType) -> DataFrame:
    return spark.createDataFrame(
        schema_differences(target, batch), "column_name string, target_type string, batch_type string"
    )


def check_no_drift(target: StructType, batch: StructType) -> None:
    diffs = schema_differences(target, batch)
    if diffs:
        detail = "; ".join(f"{n}: target {t or 'absent'}, batch {b or 'absent'}" for n, t, b in diffs)
        raise SchemaDriftError(f"batch columns differ from the target: {detail}")
