"""Corrected facts equal a full build over the corrected tables, and untouched rows stay as they were."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitloom.operators.targets import PartitionedFolder
from profitloom.plans import corrections, loads
from profitloom.plans.fact import FACT_COLUMNS, build_fact
from profitloom.sources.tables import BANK_TRANSFERS, DISBURSEMENTS, require_sources

from .conftest import spark_rows
from .fixtures import SCHEMAS, D, txn, write_sources

LATER = "2026-03-02 00:00:00"
CONTENT = [c for c in FACT_COLUMNS if c not in ("id", "loaddate")]


def built(spark, tables) -> PartitionedFolder:
    target = PartitionedFolder(spark, os.path.join(tempfile.mkdtemp(prefix="profitloom-target-"), "fact"))
    loads.full_build(spark, tables, target)
    return target


def rewritten_keys(fact) -> set[str]:
    return {r.txn_key for r in fact.read().where(F.col("loaddate") > "2026-03-02").select("txn_key").distinct().collect()}


def late(spark, items=(), lines=()):
    """Made-up later deliveries."""
    return {BANK_TRANSFERS: spark.createDataFrame(list(items), SCHEMAS[BANK_TRANSFERS]),
            DISBURSEMENTS: spark.createDataFrame(list(lines), SCHEMAS[DISBURSEMENTS])}


@pytest.fixture(scope="module")
def small(spark):
    """Two bank payments, one of them without an item, a payroll deposit, and a payment that shares the first one's details."""
    rows = [txn("A", "SEND_BANK_PAYMENT"), txn("B", "SEND_BANK_PAYMENT"), txn("C", "SEND_SME_PAYROLL_DEPOSIT"),
            txn("E", "TOP_UP", txndetailsid="DA", service_fees="4"), txn("F", "TOP_UP", service_fees="4")]
    return require_sources(spark, write_sources(
        spark, rows,
        bank_transfers=[("i1", "DA", "P", D(3), "10", None, "done")],
        bank_payouts=[("P", D(1), D("1.14"), None, "ach")],
        disbursement_lines=[("l1", "RC", D(4), "6", None, None, None, None, 1, None)],
    ))


def test_changed_ledger_rows(spark, small):
    def changes(**rows):
        found = corrections.ledger_changes(small, late(spark, **rows)).collect()
        return {r.txn_key: tuple(r[2:]) for r in found}

    # B had an empty item of cost 0; its first real one costs 2 + 1 and earns 5.
    assert changes(items=[("i2", "DB", "P", D(2), "5", None, "done")]) == {"B": (0, 3, 0, 5)}
    # A corrected item changes A and, through the shared details id, E (top-up: 2 to the biller, 4 earned).
    assert changes(items=[("i1", "DA", "P", D(3), "12", None, "done")]) == {k: (6, 6, 14, 16) for k in "AE"}
    # An item that moves from A to B changes both.
    moved = changes(items=[("i1", "DB", "P", D(3), "10", None, "done")])
    assert moved == {"A": (6, 2, 14, 4), "E": (6, 2, 14, 4), "B": (0, 4, 0, 10)}
    # Fees that change places keep the sum but not the rows.
    assert changes(lines=[("l1", "RC", D(6), "4", None, None, None, None, 1, None)]) == {"C": (0, 0, 10, 10)}
    # Columns that no rule reads change nothing, nor do rows of unknown transactions.
    assert changes(items=[("i1", "DA", "P", D(3), "10", None, "other"), ("i9", "DX", "P", D(3), "10", None, "done")]) == {}


def test_late_details_reach_their_transactions_only(spark, small):
    fact = built(spark, small)
    before = spark_rows(fact.read().where("txn_key NOT IN ('A', 'E')"))
    rows = late(spark, items=[("i1", "DA", "P", D(3), "12", None, "done")])
    updated = corrections.refresh_late_details(small, rows, fact, loaded_at=LATER)
    assert rewritten_keys(fact) == {"A", "E"}
    assert spark_rows(fact.read().select(*CONTENT)) == spark_rows(build_fact(updated).select(*CONTENT))
    assert spark_rows(fact.read().where("txn_key NOT IN ('A', 'E')")) == before
    again = spark_rows(fact.read())
    corrections.refresh_late_details(updated, rows, fact, loaded_at="2026-04-01 00:00:00")
    assert spark_rows(fact.read()) == again


def test_deleted_transactions_leave_and_free_their_fees(spark, small):
    fact = built(spark, small)
    deleted = spark.createDataFrame([("A",), ("unknown",), (None,)], "id string")
    remaining = corrections.remove_deleted(small, deleted, fact, loaded_at=LATER)
    assert rewritten_keys(fact) == {"E"}
    got = {r.txn_key: r.total_profit for r in fact.read().collect()}
    assert got == {"B": Decimal(0), "C": Decimal(10), "E": Decimal(2), "F": Decimal(2)}
    assert spark_rows(fact.read().select(*CONTENT)) == spark_rows(build_fact(remaining).select(*CONTENT))
    before = spark_rows(fact.read())
    corrections.remove_deleted(remaining, deleted, fact, loaded_at="2026-04-01 00:00:00")
    assert spark_rows(fact.read()) == before


def test_corrections_equal_a_full_build(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.001")
    tables = require_sources(spark, source_dir)
    fact = built(spark, tables)
    updated = corrections.refresh_late_details(tables, corrections.late_rows(spark, source_dir), fact, loaded_at=LATER)
    assert spark_rows(fact.read().select(*CONTENT)) == spark_rows(build_fact(updated).select(*CONTENT))
    remaining = corrections.remove_deleted(updated, updated.txns.where("id LIKE '%7'"), fact, loaded_at=LATER)
    assert spark_rows(fact.read().select(*CONTENT)) == spark_rows(build_fact(remaining).select(*CONTENT))


def test_changed_dimensions_replace_what_they_change(spark, small):
    fact = built(spark, small)
    renamed = small.with_table("client_accounts", small.raw("client_accounts").withColumn("id", F.lit("C8")))
    one = small.txns.withColumn("clientdetails", F.when(F.col("id") == "F", F.col("clientdetails")))
    tables = renamed.with_table("wallet_txns", one)
    corrections.refresh_dimensions(tables, fact, loaded_at=LATER)
    assert rewritten_keys(fact) == set("ABCEF")
    assert {r.txn_key: r.client_key for r in fact.read().collect()} == {"A": None, "B": None, "C": None, "E": None, "F": "C8"}
    before = spark_rows(fact.read())
    corrections.refresh_dimensions(tables, fact, loaded_at="2026-04-01 00:00:00")
    assert spark_rows(fact.read()) == before


def test_period_is_rebuilt_alone(spark, data_root):
    tables = require_sources(spark, os.path.join(data_root, "sf0.001"))
    fact = built(spark, tables.with_table("wallet_txns", tables.txns.where("txntype <> 'TransactionTypes_SEND_P2P'")))
    inside = F.col("date_txn_created_key").between(20250601, 20250731)
    outside = F.coalesce(~inside, F.lit(True))
    before = spark_rows(fact.read().where(outside))
    corrections.rebuild_period(tables, fact, 20250601, 20250731, LATER)
    assert spark_rows(fact.read().where(outside)) == before
    got = fact.read().where(inside)
    assert spark_rows(got.select(*CONTENT)) == spark_rows(build_fact(tables).where(inside).select(*CONTENT))
    assert got.count() and not got.where("loaddate <> TIMESTAMP_NTZ '2026-03-02 03:00:00'").count()
    with pytest.raises(ValueError, match="after its end"):
        corrections.rebuild_period(tables, fact, 20250701, 20250601)


def test_rebuilt_period_is_written_from_where_its_rows_lie(spark, data_root, monkeypatch):
    """The rows of a fact build come by day already and need no further shuffle."""
    tables = require_sources(spark, os.path.join(data_root, "sf0.001"))
    fact = built(spark, tables)
    monkeypatch.setattr(PartitionedFolder, "_gathered", lambda self, rows: pytest.fail("shuffled by day again"))
    assert corrections.rebuild_period(tables, fact, 20250601, 20250731)
