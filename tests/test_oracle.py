"""Each job with reference SQL returns exactly the rows the SQL returns, on normal and odd data."""

from __future__ import annotations

import os

import pytest

from profitloom.operators.rules import cost_ledger_rows
from profitloom.plans import diagnostics, pricing, reports
from profitloom.plans.fact import build_fact
from profitloom.plans.sql import ORACLE_SQL, REPORT_SQL
from profitloom.sources.tables import SourceTables

from .conftest import duck_rows, spark_rows

JOBS = {
    "billable_transactions": pricing.billable_transactions,
    "rule_routing": pricing.rule_routing,
    "reversal_exclusions": pricing.reversal_exclusions,
    "scheme_rate_match": pricing.scheme_rate_match,
    "date_keys": pricing.date_keys,
    "time_keys": pricing.time_keys,
    "current_wallet_lookup": pricing.current_wallet_lookup,
    "profile_lookup": pricing.profile_lookup,
    "employee_at_time": pricing.employee_at_time,
    "client_from_json": pricing.client_from_json,
    "bank_transfer_details": pricing.bank_transfer_details,
    "effective_processing_rate": pricing.effective_processing_rate,
    "payout_details": pricing.payout_details,
    "status_type_breakdown": diagnostics.status_type_breakdown,
    "unpriced_transactions": diagnostics.unpriced_transactions,
    "wallet_resolution_gaps": diagnostics.wallet_resolution_gaps,
    "unmatched_disbursements": diagnostics.unmatched_disbursements,
    "changed_transactions": diagnostics.changed_transactions,
    "load_batch_monitor": diagnostics.load_batch_monitor,
    "bank_payment_reconciliation": diagnostics.bank_payment_reconciliation,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    source_dir = os.path.join(data_root, scale)
    if not os.path.isdir(source_dir):
        source_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    df = JOBS[name](spark, source_dir)
    expected = duck_rows(source_dir, ORACLE_SQL[name], df.columns)
    got = spark_rows(df)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, reference has {len(expected)}"
    assert got == expected


@pytest.fixture(scope="module")
def stored_views(spark, data_root, tmp_path_factory):
    """The fact and the cost ledger, built once for all reports."""
    source_dir, folder = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("views"))
    tables = SourceTables(spark, source_dir)
    build_fact(tables).write.parquet(f"{folder}/fact.parquet")
    ledger = cost_ledger_rows(tables).withColumnRenamed("transaction_createdat_local", "created")
    ledger.write.parquet(f"{folder}/cost_ledger.parquet")
    return source_dir, {name: f"{folder}/{name}.parquet/*.parquet" for name in ("fact", "cost_ledger")}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql_over_the_fact(spark, stored_views, name):
    source_dir, views = stored_views
    df = getattr(reports, name)(spark, source_dir)
    expected = duck_rows(source_dir, REPORT_SQL[name], df.columns, views)
    assert expected and spark_rows(df) == expected
