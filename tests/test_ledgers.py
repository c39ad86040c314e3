"""The ledgers' fee breakdown of every rule, computed by hand on made-up transactions."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from profitloom.plans import pricing

from .fixtures import ON_US, D, txn, write_sources

YEAR = (datetime(2024, 1, 1), datetime(2024, 12, 31))


@pytest.fixture(scope="module")
def folder(spark):
    """One transaction of each kind. Scheme fee 2 with VAT 1.14; bank item 3 and 10, parent discount 1; payout fees 4 and 6."""
    rows = [
        txn("p2p-in", "RECEIVE_P2P", interchangeaction="Debit", interchange_amount="1.505"),
        txn("no-fee-row", "RECEIVE_DEPOSIT"),
        txn("bill", "BILL_PAYMENT", service_fees="5"), txn("bill-on-us", "BILL_PAYMENT", service_fees="5", transactiondomain=ON_US),
        txn("bank", "SEND_BANK_PAYMENT"), txn("bank-reversed", "SEND_BANK_PAYMENT", isreversedflag=True),
        txn("deposit", "SEND_SME_DEPOSIT"), txn("payroll", "SEND_SME_PAYROLL_DEPOSIT"),
        txn("subscription", "SEND_SME_SUBSCRIPTION_PAYMENT"), txn("p2p-out", "SEND_P2P", interchangeaction="CREDIT", interchange_amount="1.5"),
        txn("atm", "ATM_CASH_IN_REVERSAL", interchangeaction="credit", hasservicefees=True, interchange_amount="1.5", service_fees="5"),
        txn("card", "CREATE_VCN_FEES"), txn("advance", "SEND_REDEEM_SME_INADVANCE_DEPOSIT", hasservicefees=True, service_fees="5"),
        txn("failed", "BILL_PAYMENT", service_fees="5", transactionstatus="TransactionStatus_FAILED"),
    ]
    rows.append(rows[2])  # an exact repeat, which the ledgers drop
    return write_sources(
        spark, rows,
        bank_transfers=[(i, "D" + t, "P", D(3), " 10 ", None, None) for i, t in (("1", "bank"), ("2", "bank-reversed"))],
        bank_payouts=[("P", D(1), D("1.14"), None, None)],
        processor_prices=[("TransactionTypes_SEND_BANK_PAYMENT", "bank A", "ach", D("0.7"), *YEAR)],
        disbursement_lines=[("1", "Rdeposit", D(4), "6", D("0.50"), "0.25", "1.14", "1.10", 1, None), ("2", "Rpayroll", D(4), None, None, None, None, "1.14", 1, None)],
    )


def ledger(df):
    """Per transaction its rule and the values that are neither NULL nor 0."""
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: {k: v for k, v in r.asDict().items() if v and k not in ("id", "txndetailsid")} for r in rows}


def exact(rows):
    return {k: {c: v if isinstance(v, str) else Decimal(str(v)) for c, v in r.items()} | {"rule_id": rule} for k, (rule, r) in rows.items()}


def test_cost_ledger(spark, folder):
    half = {"total_cost_before_vat": 2.5, "total_cost_after_vat": 2.5}
    bank = {"corepay_fees": 3, "total_fees_cost_before_vat": 3, "total_fees_cost_after_vat": 3, "discount": 1, "entity": "bank A",
            "protocol": "ach", "price": 0.7, "total_cost_before_vat": 4, "total_cost_after_vat": 4}
    scheme = {"meeza_processing_fees": 2, "total_fees_cost_before_vat": 2, "total_fees_cost_after_vat": 2.28}
    assert ledger(pricing.cost_ledger(spark, folder)) == exact({
        "p2p-in": ("C1", scheme | {"total_cost_before_vat": 3.51, "total_cost_after_vat": 3.79}),
        "bill": ("C2", half), "bill-on-us": ("C2", {}),
        "bank": ("C3", bank), "bank-reversed": ("C3", bank),
        "deposit": ("C4", scheme | {"employee_discount": 0.5, "transaction_discount": 0.25, "discount": 0.75,
                                    "total_cost_before_vat": 2.75, "total_cost_after_vat": 3.03}),
    })


def test_revenue_ledger(spark, folder):
    def both(value):
        return {"total_revenue_before_vat": value, "total_revenue_after_vat": value}

    assert ledger(pricing.revenue_ledger(spark, folder)) == exact({
        "bank": ("R1", {"bank_vat": 1.14, "total_vat": 1.14, "bank_fees": 10, "total_revenue_before_vat": 10, "total_revenue_after_vat": 11.4}),
        "deposit": ("R2", {"employee_vat": 1.14, "transaction_vat": 1.1, "total_vat": 2.24, "employee_fees": 4, "transaction_fees": 6,
                           "total_revenue_before_vat": 10, "total_revenue_after_vat": 22.4}),
        # A missing VAT multiplier counts as 1 in the total and as 0 in the breakdown.
        "payroll": ("R3", {"transaction_vat": 1.14, "total_vat": 1.14, "employee_fees": 4, "total_revenue_before_vat": 4, "total_revenue_after_vat": 8.56}),
        "subscription": ("R4", both(100)), "p2p-out": ("R5", both(1.5)), "atm": ("R6", both(6.5)), "bill": ("R7", both(5)),
        "bill-on-us": ("R7", both(5)), "card": ("R8", both(100)), "advance": ("R9", both(5)),
    })


RULES = {
    "scheme_cost": {"p2p-in"}, "biller_fee_share_cost": {"bill", "bill-on-us"}, "bank_transfer_cost": {"bank", "bank-reversed"},
    "business_deposit_cost": {"deposit"}, "bank_transfer_fee_revenue": {"bank"}, "business_deposit_fee_revenue": {"deposit"},
    "payroll_fee_revenue": {"payroll"}, "subscription_revenue": {"subscription"}, "p2p_interchange_revenue": {"p2p-out"},
    "atm_fee_revenue": {"atm"}, "biller_service_fee_revenue": {"bill", "bill-on-us"}, "virtual_card_fee_revenue": {"card"},
    "advance_redemption_fee_revenue": {"advance"},
}


@pytest.mark.parametrize("name", RULES)
def test_each_rule_gives_its_part_of_the_ledger(spark, folder, name):
    whole = ledger(pricing.cost_ledger(spark, folder) if name.endswith("cost") else pricing.revenue_ledger(spark, folder))
    got = ledger(getattr(pricing, name)(spark, folder))
    assert set(got) == RULES[name]
    for key, row in got.items():
        shared = {c: v for c, v in row.items() if c not in ("scheme_fee", "fee_after_vat", "transactiondomain")}
        assert shared == {c: v for c, v in whole[key].items() if c in shared} and shared.keys() >= {c for c in whole[key] if c.endswith("_vat") and "total_" in c and "fees" not in c and c != "total_vat"}
