"""Planted faults in a small fact are found by every check; columns, types and profiles over time."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from profitloom.operators import quality
from profitloom.operators.lookups import profile_drift
from profitloom.operators.targets import PartitionedFolder
from profitloom.plans import loads
from profitloom.plans.fact import FACT_DDL, FACT_SCHEMA, build_fact
from profitloom.sources.tables import require_sources

from .conftest import spark_rows
from .fixtures import SCHEMAS, txn, write_sources


@pytest.fixture(scope="module")
def tables(spark):
    """Four transactions; the client of all of them stands in the client table twice under one id."""
    clients = [("C7", "7", "Client seven", None, datetime(2023, 1, 1)), ("C7", "8", "Again", None, datetime(2023, 1, 1))]
    return require_sources(spark, write_sources(spark, [txn(k, "OTHER") for k in "ABCD"], client_accounts=clients))


@pytest.fixture(scope="module")
def sound(spark, tables):
    return spark.createDataFrame(build_fact(tables).collect(), FACT_DDL)


@pytest.fixture(scope="module")
def damaged(sound):
    """A has no id, B is stored twice, C names an unknown wallet and day, and D is gone."""
    c = F.col("txn_key") == "C"
    fact = sound.where("txn_key <> 'D'").withColumns({
        "id": F.when(F.col("txn_key") != "A", F.col("id")),
        "wallet_key": F.when(c, F.lit("missing")).otherwise(F.col("wallet_key")),
        "date_txn_created_key": F.when(c, F.lit(19000101)).otherwise(F.col("date_txn_created_key")),
    })
    return fact.unionByName(fact.where("txn_key = 'B'"))


def test_report_counts_each_fault(sound, damaged, tables):
    def faults(fact):
        return {(r.check_name, r.column_name): r.violations for r in quality.quality_report(fact, tables).collect() if r.violations}

    doubled = {("many_to_one", "client_key"): 1}
    assert faults(sound) == doubled
    assert faults(damaged) == doubled | {
        ("not_null", "id"): 1, ("unique", "id"): 1, ("foreign_key", "wallet_key"): 1, ("foreign_key", "date_txn_created_key"): 1}
    assert quality.quality_report(sound, tables).count() == 24


def test_report_counts_keys_in_one_shuffle(spark, sound, tables):
    """Used and parent keys meet in a single exchange; the transactions' keys are most of what a report sends."""
    plan = quality.key_violations(sound, tables)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and " key#" in line for line in plan.splitlines()) == 1
    report = quality.quality_report(sound, tables)._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "key_value" in line for line in report.splitlines())


def test_orphans_and_doubled_parents(damaged, tables):
    usage, parents = quality.fact_key_usage(damaged), quality.parent_key_counts(tables)
    assert {tuple(r) for r in quality.orphan_keys(usage, parents).collect()} == {
        ("wallet_key", "missing", 1), ("date_txn_created_key", "19000101", 1)}
    assert [tuple(r) for r in quality.cardinality_violations(usage, parents).collect()] == [("client_key", "C7", 2, 4)]


def test_audit_names_the_transactions(damaged, tables):
    assert {tuple(r) for r in quality.audit(damaged, tables).collect()} == {
        ("not_null", "id", "A", 1), ("unique", "id", "B", 2), ("foreign_key", "wallet_key", "C", 1),
        ("foreign_key", "date_txn_created_key", "C", 1), ("missing", "txn_key", "D", 0)}


def test_audit_shuffles_digests_of_keys(damaged, tables):
    plan = quality.audit(damaged, tables)._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "key_value" in line for line in plan.splitlines())


def test_publishing_needs_a_sound_fact(spark, sound, damaged, tables):
    target = PartitionedFolder(spark, os.path.join(tempfile.mkdtemp(prefix="profitloom-target-"), "fact"))
    loads.guarded_publish(tables, sound, target)
    with pytest.raises(quality.ConstraintError) as refused:
        loads.guarded_publish(tables, damaged, target)
    assert refused.value.violations == {"not_null": 1, "unique": 1, "foreign_key": 2}
    assert spark_rows(target.read()) == spark_rows(sound)


def test_contract_names_every_wrong_column(sound):
    wrong = sound.withColumn("amount", F.col("amount").cast("string")).drop("loaddate").withColumn("note", F.lit(1))
    with pytest.raises(quality.ContractError, match="amount is string, expected double; missing column loaddate .*; extra column note"):
        quality.conform(wrong, FACT_SCHEMA)
    assert quality.conform(sound.select(*reversed(sound.columns)), FACT_SCHEMA).columns == sound.columns
    with pytest.raises(Exception, match="id is NULL"):
        quality.conform(sound.withColumn("id", F.lit(None).cast("string")), FACT_SCHEMA).collect()


def test_profiles_at_transaction_time(spark):
    """Wallet W changed its profile on 1 March; X kept it; Y has no current version; Z had both profiles at once."""
    march, april = datetime(2024, 3, 1), datetime(2024, 4, 1)
    start = datetime(2023, 1, 1)
    wallets = spark.createDataFrame([
        ("w1", "W", "M", "P1", "retail", False, start, march), ("w2", "W", "M", "P2", "retail", True, march, None),
        ("x1", "X", "M", "P1", "retail", None, start, march), ("x2", "X", "M", "P1", "retail", True, march, None),
        ("y1", "Y", "M", "P1", "retail", None, start, None),
        ("z1", "Z", "M", "P1", "retail", False, start, april), ("z2", "Z", "M", "P1", "bank", False, start, april),
        ("z3", "Z", "M", "P2", "retail", False, start, march), ("z4", "Z", "M", "P2", "retail", True, april, None),
    ], SCHEMAS["wallet_versions"])
    times = {"before": datetime(2024, 2, 1), "at": march, "after": datetime(2024, 3, 2)}
    txns = spark.createDataFrame([txn(f"{w}-{n}", "OTHER", walletdetailsid=w, transaction_createdat_local=t)
                                  for w in "WXYZ" for n, t in times.items()] * 2, SCHEMAS["wallet_txns"])
    got = {(r.txn_key, r.wallet_key, r.past_wallet_key) for r in profile_drift(txns, wallets).collect()}
    # At the very moment of the change both versions of W are valid, so nothing has drifted.
    assert got == {("W-before", "w2", "w1"), ("Z-after", "z4", "z1"), ("Z-after", "z4", "z2")}
    assert profile_drift(txns, wallets).count() == 3
