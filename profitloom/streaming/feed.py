"""The transaction feed read as an append-only stream of Parquet files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.tables import TXN, conform_source, read_raw


def feed_glob(source_dir: str, name: str = TXN) -> str:
    """A glob that matches the table's file (or folder of files); file streams need a pattern, not a file."""
    path = os.path.join(source_dir, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return glob.escape(path[:-1]) + "[" + path[-1] + "]"


def txn_stream(spark: SparkSession, source_dir: str, bytes_per_batch: int = 2**30) -> DataFrame:
    """``wallet_txns`` as a stream in file order, typed like the batch reader.

    A micro-batch takes files up to ``bytes_per_batch``, so that a feed of many
    small files doesn't pay for a whole update of the target with each of them.
    """
    schema = read_raw(spark, source_dir, TXN).schema
    raw = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(
        feed_glob(source_dir)
    )
    return conform_source(raw, TXN)


def stream_home(spark: SparkSession, name: str) -> str:
    """Folder for a streaming job's sinks and checkpoint under the session's shared checkpoint folder."""
    return os.path.join(work_dir(spark), "profitloom", "streams", name)
