"""Stored tables: loads write only the partitions they affect, and a failed load changes nothing."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from profitloom.operators import skew
from profitloom.operators.load import SchemaDriftError
from profitloom.operators.targets import MOST_FILES, CatalogTable, PartitionedFolder

from .conftest import spark_rows

SCHEMA = "txn_key string, date_txn_created_key int, v int"
START = [("a", 1, 1), ("b", 1, 2), ("c", 2, 3), ("d", None, 4), ("e", 3, 5)]


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def files(target) -> dict[str, float]:
    """Every visible file with its time of writing."""
    found = [os.path.join(d, f) for d, _, fs in os.walk(target.path) if "/_loads" not in d for f in fs]
    return {f: os.stat(f).st_mtime_ns for f in found if f.endswith(".parquet")}


@pytest.fixture
def target(spark):
    out = PartitionedFolder(spark, os.path.join(tempfile.mkdtemp(prefix="profitloom-target-"), "fact"))
    out.replace(rows(spark, START))
    return out


def test_refresh_writes_affected_partitions_only(spark, target):
    before = files(target)
    # "c" moves from day 2, which loses its last row, to day 4; "b" is replaced by two rows.
    written = target.refresh(rows(spark, [("c", 4, 30), ("b", 1, 20), ("b", 1, 21)]))
    assert written == [f"date_txn_created_key={d}" for d in (1, 2, 4)]
    want = [("a", 1, 1), ("b", 1, 20), ("b", 1, 21), ("c", 4, 30), ("d", None, 4), ("e", 3, 5)]
    assert spark_rows(target.read()) == spark_rows(rows(spark, want))
    plain = spark.read.parquet(target.path).select("txn_key", "date_txn_created_key", "v")
    assert spark_rows(plain) == spark_rows(target.read())
    after = files(target)
    untouched = {f for f in before if "key=3/" in f or "DEFAULT" in f}
    assert len(untouched) == 2 and all(after[f] == before[f] for f in untouched)
    assert not [f for f in after if "key=2/" in f] and "date_txn_created_key=2" not in target.partitions()
    marked = {r.txn_key for r in target.read().where(target.rewritten(written)).collect()}
    assert marked == {"a", "b", "c"}


def test_loads_write_zstd(target, spark):
    target.refresh(rows(spark, [("b", 1, 20)]))
    assert files(target) and all(f.endswith(".zstd.parquet") for f in files(target))


def test_rows_move_into_and_out_of_the_partition_without_a_day(spark, target):
    written = target.refresh(rows(spark, [("d", 3, 40), ("a", None, 10)]))
    assert len(written) == 3
    assert spark_rows(target.read()) == spark_rows(rows(spark, [("a", None, 10), ("b", 1, 2), ("c", 2, 3), ("d", 3, 40), ("e", 3, 5)]))


def test_empty_batch_changes_nothing(spark, target):
    before = files(target)
    assert target.refresh(rows(spark, [])) == []
    assert files(target) == before


def test_drift_is_refused_before_writing(spark, target):
    before = files(target)
    with pytest.raises(SchemaDriftError, match="note"):
        target.refresh(rows(spark, [("a", 1, 9)]).selectExpr("*", "'x' AS note"))
    assert files(target) == before


def test_failed_batch_and_failed_move_leave_the_rows(spark, target, monkeypatch):
    before = files(target)
    with pytest.raises(Exception, match="bad fee"):
        target.refresh(rows(spark, [("a", 1, 9)]).selectExpr("txn_key", "date_txn_created_key", "CAST(raise_error('bad fee') AS INT) AS v"))
    move, calls = PartitionedFolder._move, []

    def failing(self, old, new):
        calls.append(old)
        if len(calls) == 4:
            raise OSError("disk gone")
        move(self, old, new)

    monkeypatch.setattr(PartitionedFolder, "_move", failing)
    with pytest.raises(OSError, match="disk gone"):
        target.refresh(rows(spark, [("a", 1, 9), ("c", 2, 9)]))
    assert files(target) == before


def test_next_load_takes_back_what_a_dead_one_moved(spark, target, monkeypatch):
    want = spark_rows(target.read())
    move, calls = PartitionedFolder._move, []

    def dying(self, old, new):
        calls.append(old)
        if len(calls) > 3:
            raise KeyboardInterrupt  # ends the process without any clean-up
        move(self, old, new)

    monkeypatch.setattr(PartitionedFolder, "_move", dying)
    with pytest.raises(KeyboardInterrupt):
        target.refresh(rows(spark, [("a", 1, 9), ("c", 2, 9)]))
    monkeypatch.setattr(PartitionedFolder, "_move", move)
    assert spark_rows(target.read()) != want
    target.refresh(rows(spark, []))
    assert spark_rows(target.read()) == want


def test_undo_returns_to_each_earlier_state(spark, target):
    states = [spark_rows(target.read())]
    for batch in ([("c", 4, 30)], [("c", 2, 31), ("f", 9, 1)]):
        target.refresh(rows(spark, batch))
        states.append(spark_rows(target.read()))
    for want in reversed(states[:-1]):
        target.undo()
        assert spark_rows(target.read()) == want
    with pytest.raises(ValueError, match="no earlier state"):
        target.undo()


def test_refused_content_is_never_visible(spark, target):
    want = spark_rows(target.read())

    def refuse(written):
        assert written.count() == 1 and spark_rows(target.read()) == want
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        target.replace(rows(spark, [("z", 1, 1)]), check=refuse)
    assert spark_rows(target.read()) == want


def test_range_is_replaced_alone(spark, target):
    assert target.replace_range(rows(spark, [("x", 2, 7), ("y", 9, 7)]), 1, 3) == [f"date_txn_created_key={d}" for d in (1, 2, 3)]
    assert spark_rows(target.read()) == spark_rows(rows(spark, [("x", 2, 7), ("d", None, 4)]))


def test_catalog_table_switches_whole_copies(spark):
    database = f"marts_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tempfile.mkdtemp(prefix='profitloom-marts-')}'")
    table = CatalogTable(spark, f"{database}.fact")
    assert not table.exists()
    table.replace(rows(spark, START))
    earlier = table.read()
    table.refresh(rows(spark, [("c", 4, 30)]), also=spark.createDataFrame([("e",)], "txn_key string"))
    assert spark_rows(spark.table(table.name)) == spark_rows(rows(spark, [("a", 1, 1), ("b", 1, 2), ("c", 4, 30), ("d", None, 4)]))
    assert spark_rows(earlier) == spark_rows(rows(spark, START))  # a query that had begun keeps its files
    with pytest.raises(SchemaDriftError):
        table.refresh(rows(spark, [("a", 1, 9)]).drop("v"))


def test_partition_of_many_files_is_gathered(spark, target):
    """Each load adds a file to the day that it affects, until the day has too many."""
    for i in range(MOST_FILES + 2):
        target.refresh(rows(spark, [(f"n{i}", 1, i)]).coalesce(1), by_day=True)
    assert len([f for f in files(target) if "key=1/" in f]) <= MOST_FILES
    assert target.read().where("date_txn_created_key = 1").count() == MOST_FILES + 4


def test_rows_that_lie_by_day_are_written_without_a_shuffle(spark, target):
    """A fact that is read from its day files and published again stays in the tasks that read it."""
    copy = PartitionedFolder(spark, f"{target.path}-copy")
    stages = {}
    for by_day in (False, True):
        group = f"copy-{uuid.uuid4().hex}"
        spark.sparkContext.setJobGroup(group, "copy")
        copy.replace(target.read(), by_day=by_day)
        tracker = spark.sparkContext.statusTracker()
        stages[by_day] = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        assert spark_rows(copy.read()) == spark_rows(target.read())
    assert len(stages[True]) == 1 < len(stages[False])


def test_load_of_many_new_keys_leaves_stored_rows_in_place(spark, target, monkeypatch):
    """Only keys that have rows already are looked for among the stored ones, and these may be many as well."""
    sent = [(f"n{i}", 1, i) for i in range(20)] + [("b", 1, 20), (None, 1, 0)]
    want = [r for r in START if r[0] != "b"] + sent
    for most in (2, 0):
        monkeypatch.setattr(skew, "FEW_KEYS", most)
        assert target.refresh(rows(spark, sent)) == ["date_txn_created_key=1"]
        assert spark_rows(target.read()) == spark_rows(rows(spark, want))
        target.undo()
