"""Hand-computed cases of the fee rules and of the fact's fan-out, on made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from profitloom.plans import reports
from profitloom.plans.fact import build_fact
from profitloom.sources.tables import SourceTables

from .fixtures import ON_US, D, txn, write_sources

BANK = dict(
    bank_transfers=[("BT1", "DG8", "B1", D(3), "10", None, "done")],
    bank_payouts=[("B1", D(1), D("1.14"), None, "ach")],
)
PAYOUT = dict(disbursement_lines=[("L1", "RG13", D(4), "6", D("0.50"), "0.25", "1.14", "1.14", 1, None)])

# (case, transaction row, extra tables, cost before, cost after, revenue before, revenue after, profit)
CASES = [
    ("G1", txn("G1", "RECEIVE_P2P", interchangeaction="DEBIT", interchange_amount="1.50"), {},
     "3.50", "3.78", "0", "0", "-3.50"),
    ("G2", txn("G2", "RECEIVE_P2P", interchangeaction="credit"), {}, "2.00", "2.00", "0", "0", "-2.00"),
    ("G3", txn("G3", "RECEIVE_P2P", interchangeaction="debit"), {}, "0", "0", "0", "0", "0"),
    ("G4", txn("G4", "RECEIVE_P2P", interchangeaction="DEBIT", interchange_amount="1.50", transactiondomain=ON_US),
     {}, "0", "0", "0", "0", "0"),
    ("G5", txn("G5", "BILL_PAYMENT", service_fees="5"), {}, "2.50", "2.50", "5.00", "5.00", "2.50"),
    ("G6", txn("G6", "TOP_UP", service_fees="5", transactiondomain=ON_US,
               transactionstatus="TransactionStatus_PENDING_ADVICE"), {}, "0", "0", "5.00", "5.00", "5.00"),
    ("G7", txn("G7", "BILL_PAYMENT", service_fees="0.05"), {}, "0.03", "0.03", "0.05", "0.05", "0.03"),
    ("G8", txn("G8", "SEND_BANK_PAYMENT"), BANK, "4.00", "4.00", "10.00", "11.40", "6.00"),
    ("G9", txn("G8", "SEND_BANK_PAYMENT", isreversedflag=True), BANK, "4.00", "4.00", "0", "0", "-4.00"),
    ("G13", txn("G13", "SEND_SME_DEPOSIT"), PAYOUT, "2.75", "3.03", "10.00", "22.80", "7.25"),
    ("G16", txn("G16", "SEND_SME_PAYROLL_DEPOSIT", transactionreference="RG16"),
     dict(disbursement_lines=[("L1", "RG16", D(4), "6", None, None, None, None, 1, None)]),
     "0", "0", "10.00", "20.00", "10.00"),
    ("G17", txn("G17", "SEND_SME_SUBSCRIPTION_PAYMENT"), {}, "0", "0", "100.00", "100.00", "100.00"),
    ("G18", txn("G18", "SEND_SME_SUBSCRIPTION_PAYMENT", isreversedflag=None), {}, "0", "0", "0", "0", "0"),
    ("G19", txn("G19", "SEND_P2P", interchangeaction="Credit", interchange_amount="1.50"), {},
     "0", "0", "1.50", "1.50", "1.50"),
    ("G20", txn("G20", "ATM_CASH_OUT", interchangeaction="credit", hasservicefees=True, interchange_amount="1.50",
                service_fees="5"), {}, "2.00", "2.00", "6.50", "6.50", "4.50"),
    ("G21", txn("G21", "ATM_CASH_OUT", interchangeaction="credit", hasservicefees=True, interchange_amount="1.50"),
     {}, "2.00", "2.00", "0", "0", "-2.00"),
    ("G22", txn("G22", "ATM_CASH_OUT_REVERSAL", service_fees="5"), {}, "0", "0", "5.00", "5.00", "5.00"),
    ("G23", txn("G23", "CREATE_VCN_FEES", isreversedflag=True), {}, "0", "0", "100.00", "100.00", "100.00"),
    ("G24", txn("G24", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", hasservicefees=True, service_fees="5"), {},
     "0", "0", "5.00", "5.00", "5.00"),
    ("G25", txn("G25", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", service_fees="5"), {}, "0", "0", "0", "0", "0"),
    ("G26", txn("G26", "BILL_PAYMENT", service_fees="5", transactionstatus="TransactionStatus_FAILED"), {},
     "0", "0", "0", "0", "0"),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_case_totals(spark, case):
    name, row, extra, cb, ca, rb, ra, profit = case
    if name == "G8" or name == "G9":
        row = row[:1] + ("DG8",) + row[2:]
    if name == "G13":
        row = row[:2] + ("RG13",) + row[3:]
    folder = write_sources(spark, [row], **extra)
    got = reports.transaction_measures(spark, folder).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.total_cost_before_vat, r.total_cost_after_vat, r.total_revenue_before_vat,
            r.total_revenue_after_vat, r.total_profit) == tuple(Decimal(x) for x in (cb, ca, rb, ra, profit))


def test_shared_details_id_multiplies_profit_only(spark):
    """Two bill payments under one details id: each gets both ledger rows, profit doubles (fan-out)."""
    rows = [txn("A", "BILL_PAYMENT", service_fees="5", txndetailsid="DX"),
            txn("B", "BILL_PAYMENT", service_fees="5", txndetailsid="DX")]
    got = {r.txn_key: r for r in reports.transaction_measures(spark, write_sources(spark, rows)).collect()}
    assert set(got) == {"A", "B"}
    for r in got.values():
        assert r.total_cost_before_vat == Decimal("2.50") and r.total_revenue_before_vat == Decimal("5.00")
        assert r.total_profit == Decimal("10.00")


def test_two_items_under_one_parent_give_four_rows(spark):
    """A bank payment with two items: 2 cost x 2 revenue rows, one fact row per distinct total pair."""
    rows = [txn("G28", "SEND_BANK_PAYMENT", txndetailsid="DG28")]
    folder = write_sources(
        spark, rows,
        bank_transfers=[("BT1", "DG28", "B1", D(3), "10", None, "done"), ("BT2", "DG28", "B1", D(5), " 20 ", None, "x")],
        bank_payouts=[("B1", D(1), D("1.14"), None, "ach")],
    )
    got = sorted(
        (r.total_cost_before_vat, r.total_revenue_before_vat, r.total_profit)
        for r in reports.transaction_measures(spark, folder).collect()
    )
    assert got == sorted((Decimal(a), Decimal(b), Decimal(c)) for a, b, c in
                         [("4", "10", "6"), ("4", "20", "16"), ("6", "10", "4"), ("6", "20", "14")])


def test_fact_keys_and_employee_flag(spark):
    """Wallet, employee (inclusive spell), client from JSON text or number, minute-truncated time key."""
    rows = [txn("K1", "OTHER"), txn("K2", "OTHER", clientdetails='{"clientId": "7"}'),
            txn("K3", "OTHER", walletdetailsid="W-unknown"), txn("K4", "OTHER", clientdetails="{broken")]
    fact = {r.txn_key: r for r in build_fact(SourceTables(spark, write_sources(spark, rows))).collect()}
    assert fact["K1"].wallet_key == "WK1" and fact["K1"].employee_key == "E1" and fact["K1"].client_key == "C7"
    assert fact["K1"].is_employee and fact["K2"].client_key == "C7"
    assert fact["K1"].time_txn_created_key == 130500 and fact["K1"].date_txn_created_key == 20240110
    assert fact["K1"].date_txn_commit_key is None and fact["K1"].profile_key == "PK1"
    assert fact["K3"].wallet_key is None and fact["K3"].employee_key is None and not fact["K3"].is_employee
    assert fact["K4"].client_key is None
    assert fact["K1"].loaddate == datetime(2026, 3, 1, 3, 0)
    ids = [r.id for r in fact.values()]
    assert len(set(ids)) == len(ids) and all(len(i) == 32 for i in ids)
