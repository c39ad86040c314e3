"""Where the fact is stored, and how a load changes it.

``PartitionedFolder`` keeps the rows of each creation day in a folder of its
own, and a load writes only the days that it affects. ``CatalogTable`` is a
named table that moves to a complete new copy in one step of the catalog.
Both offer the same methods, so that every load works with either.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.identity import new_run_id
from .load import COMPRESSION, check_no_drift, keyed_upsert, publish, stored
from .skew import having, lacking

DAY = "date_txn_created_key"
KEY = "txn_key"

# A partition with more files than this is gathered anew by the next load that affects it.
MOST_FILES = 8

Check = Callable[[DataFrame], None]


class PartitionedFolder:
    """A table in folders ``<column>=<value>``, which any Parquet reader can read as it stands.

    A load first writes its partitions to ``_loads/<run>/new``, a name that
    readers skip. Then it moves each old partition to ``_loads/<run>/old`` and
    the new one into its place. Partitions that it doesn't affect keep their
    files. If a move fails, all moves are taken back; if the whole process dies
    between moves, the next load takes them back before it begins.

    One load runs at a time. A query that is reading a partition while it is
    being replaced may fail and has to be started again. Replaced partitions
    stay in ``_loads`` for ``undo``; folders there may be deleted, oldest first,
    once nobody needs to return to them, except for the newest one.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = DAY):
        self.spark, self.path, self.column = spark, path.rstrip("/"), column
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils.toString
        self._fs = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- reading

    def exists(self) -> bool:
        return bool(self._loads("done"))

    def read(self) -> DataFrame:
        """The current rows, with the columns in the order they were written in."""
        return self._rows(self.path, StructType.fromJson(self._log(self._loads("done")[-1])["schema"]))

    def partitions(self) -> list[str]:
        """Names of the folders that hold the current rows."""
        return self._names(self.path, f"{self.column}=")

    # ---------------------------------------------------------------- writing

    def replace(self, rows: DataFrame, run_id: str | None = None, check: Check | None = None, by_day: bool = False) -> None:
        """Make ``rows`` the whole content. ``check`` sees them as written and may raise to refuse them.

        ``by_day`` tells that the rows of a partition lie in few tasks already
        and can be written from there, without another shuffle.
        """
        self.recover()
        run = self._new_run(run_id)
        self._write(rows if by_day else self._gathered(rows), run)
        if check is not None:
            try:
                check(self._rows(f"{run}/new", rows.schema))
            except Exception:
                self._fs.delete(self._path(run), True)  # written by this very call
                raise
        self._switch(run, rows.schema, self.partitions())

    def refresh(self, batch: DataFrame, also: DataFrame | None = None, run_id: str | None = None,
                by_day: bool = False) -> list[str]:
        """Replace all rows of the batch's keys, and of the keys in ``also``, by the rows of the batch.

        Returns the affected partitions: those that held such rows, and those of
        the batch. A partition without rows afterwards disappears. Fails before
        anything is written if the batch's columns differ from the table's.
        ``by_day`` says the same of the batch as in ``replace``.
        """
        self.recover()
        current = self.read()
        check_no_drift(current.schema, batch.schema)
        run = self._new_run(run_id)
        # The batch is computed once; its keys, its days and its rows are read from here.
        (batch if by_day else self._gathered(batch)).write.option("compression", COMPRESSION).parquet(f"{run}/batch")
        batch = self.spark.read.schema(batch.schema).parquet(f"{run}/batch").select(*current.columns)
        keys = batch.select(F.col(KEY).alias("_key"))
        if also is not None:
            keys = keys.unionByName(also.select(F.col(KEY).alias("_key")))
        keys = keys.where(F.col("_key").isNotNull()).distinct()
        # Most keys of a load are new, so the few that have rows already decide how the others are kept.
        held = having(current.select(KEY, self.column), KEY, keys).distinct()
        held.write.parquet(f"{run}/held")
        held = self.spark.read.schema(held.schema).parquet(f"{run}/held")
        # At most one value for each day of the calendar.
        days = [r[0] for r in held.select(self.column).unionByName(batch.select(self.column)).distinct().collect()]
        if days:
            kept, moved = lacking(current.where(self._among(days)), KEY, held.select(KEY))
            # Rows that are kept where they are read leave those of a day together.
            files = Counter(file.split("/")[-2] for file in current.inputFiles())
            together = max(files[self._name(d)] for d in days) <= MOST_FILES
            kept = kept if together else self._gathered(kept)
            kept = kept if moved is None else kept.unionByName(self._gathered(moved))
            self._write(kept.unionByName(batch), run)
            self._switch(run, current.schema, [n for n in self.partitions() if n in {self._name(d) for d in days}])
        for part in ("batch", "held"):
            self._fs.delete(self._path(f"{run}/{part}"), True)  # written by this very call
        return sorted(self._name(d) for d in days)

    def replace_range(self, rows: DataFrame, first: int, last: int, run_id: str | None = None,
                      by_day: bool = False) -> list[str]:
        """Replace the partitions from ``first`` to ``last`` by those of ``rows`` in this range; returns their names.

        ``by_day`` says the same of the rows as in ``replace``.
        """
        self.recover()
        current = self.read()
        check_no_drift(current.schema, rows.schema)
        run = self._new_run(run_id)
        rows = rows.where(F.col(self.column).between(first, last))
        self._write(rows if by_day else self._gathered(rows), run)
        values = {name: name.partition("=")[2] for name in self.partitions()}
        old = [name for name, value in values.items() if value.isdigit() and first <= int(value) <= last]
        self._switch(run, current.schema, old)
        return sorted({*old, *self._log(run)["new"]})

    def undo(self) -> None:
        """Return to the rows before the last load, files included."""
        done = self._loads("done")
        if len(done) < 2:
            raise ValueError(f"{self.path} has no earlier state to return to")
        self._take_back(done[-1])

    def recover(self) -> None:
        """Take back the moves of a load that ended between them."""
        for run in reversed(self._loads("log.json")):
            if not self._has(f"{run}/done") and not self._has(f"{run}/undone"):
                self._take_back(run)

    def rewritten(self, partitions: list[str]) -> Column:
        """Whether a row lies in one of these partitions."""
        return F.coalesce(F.concat(F.lit(f"{self.column}="), F.col(self.column)), F.lit(self._name(None))).isin(partitions)

    # ---------------------------------------------------------------- files

    def _name(self, value) -> str:
        return f"{self.column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def _among(self, values: list) -> Column:
        found = F.col(self.column).isin([v for v in values if v is not None])
        return found | F.col(self.column).isNull() if None in values else found

    def _rows(self, path: str, schema: StructType) -> DataFrame:
        self._fs.mkdirs(self._path(path))
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Few files a day, and several for a day that fills more than one task.
        return rows.hint("rebalance", F.col(self.column))

    def _write(self, rows: DataFrame, run: str) -> None:
        rows.write.option("compression", COMPRESSION).partitionBy(self.column).parquet(f"{run}/new")

    def _new_run(self, run_id: str | None) -> str:
        return f"{self.path}/_loads/{time.time_ns():020d}-{run_id or new_run_id()}"

    def _has(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def _names(self, path: str, start: str = "") -> list[str]:
        found = self._fs.listStatus(self._path(path)) if self._has(path) else []
        return sorted(n for n in (s.getPath().getName() for s in found) if n.startswith(start))

    def _loads(self, holding: str) -> list[str]:
        """Folders of earlier loads, oldest first, that hold the given file."""
        runs = (f"{self.path}/_loads/{name}" for name in self._names(f"{self.path}/_loads"))
        return [run for run in runs if self._has(f"{run}/{holding}")]

    def _log(self, run: str) -> dict:
        file = self._fs.open(self._path(f"{run}/log.json"))
        try:
            return json.loads(self._text(file, "UTF-8"))
        finally:
            file.close()

    def _put(self, path: str, text: str = "") -> None:
        file = self._fs.create(self._path(path))
        file.write(bytearray(text, "utf-8"))
        file.close()

    def _move(self, old: str, new: str) -> None:
        if not self._fs.rename(self._path(old), self._path(new)):
            raise OSError(f"cannot move {old} to {new}")

    def _switch(self, run: str, schema: StructType, old: list[str]) -> None:
        new = self._names(f"{run}/new", f"{self.column}=")
        self._fs.mkdirs(self._path(f"{run}/old"))
        self._put(f"{run}/log.json", json.dumps({"schema": schema.jsonValue(), "old": old, "new": new}))
        try:
            for name in sorted({*old, *new}):
                if name in old:
                    self._move(f"{self.path}/{name}", f"{run}/old/{name}")
                if name in new:
                    self._move(f"{run}/new/{name}", f"{self.path}/{name}")
            self._put(f"{run}/done")
        except Exception:
            self._take_back(run)
            raise

    def _take_back(self, run: str) -> None:
        log = self._log(run)
        for name in sorted({*log["old"], *log["new"]}):
            if name in log["old"] and not self._has(f"{run}/old/{name}"):
                continue  # never moved, or back already
            if name in log["new"] and not self._has(f"{run}/new/{name}"):
                self._move(f"{self.path}/{name}", f"{run}/new/{name}")
            if name in log["old"]:
                self._move(f"{run}/old/{name}", f"{self.path}/{name}")
        if self._has(f"{run}/done"):
            self._move(f"{run}/done", f"{run}/undone")
        else:
            self._put(f"{run}/undone")


class CatalogTable:
    """A table that other tools read by its name.

    Each load writes a complete copy beside the earlier ones. Then the catalog
    points the name to it, in one step, so that a reader sees the rows from
    before or after the load and running queries keep their files.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, run_id: str | None = None, check: Check | None = None, by_day: bool = False) -> None:
        """Make ``rows`` the whole content. ``check`` sees them as written and may raise to refuse them."""
        database, table = self.name.rsplit(".", 1)
        home = self.spark.catalog.getDatabase(database).locationUri.rstrip("/")
        copy = publish(rows, f"{home}/{table}-copies", run_id or uuid.uuid4().hex)
        if check is not None:
            check(self.spark.read.parquet(copy))
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{copy}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.catalog.createTable(self.name, path=copy, source="parquet", schema=rows.schema)

    def refresh(self, batch: DataFrame, also: DataFrame | None = None, run_id: str | None = None,
                by_day: bool = False) -> None:
        """Replace all rows of the batch's keys, and of the keys in ``also``, by the rows of the batch."""
        current = self.read()
        check_no_drift(current.schema, batch.schema)
        if also is not None:
            current = current.join(also.select(F.col(KEY).alias("_key")).distinct(), F.col(KEY) == F.col("_key"), "left_anti")
        with stored(batch) as batch:
            self.replace(keyed_upsert(current, batch, KEY), run_id)


Target = PartitionedFolder | CatalogTable
