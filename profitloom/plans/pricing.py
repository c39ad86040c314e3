"""Pricing jobs: each fee rule alone, both ledgers, and the lookup reports behind them.

Every function takes a Spark session and the folder holding the source tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.identity import DEFAULT_RUN_TS
from ..operators import filters, lookups
from ..operators.rules import (
    COST_COLUMNS,
    REVENUE_COLUMNS,
    cost_ledger_rows,
    cost_rule_report,
    revenue_ledger_rows,
    revenue_rule_report,
)
from ..sources.tables import SourceTables

RunTs = str | datetime


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ------------------------------------------------------------------ cost rules


def scheme_cost(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Scheme-routed transactions: scheme fee, plus interchange on debits (rows without a fee row dropped)."""
    cols = ["scheme_fee", "fee_after_vat", "total_cost_before_vat", "total_cost_after_vat"]
    return cost_rule_report(_tables(spark, source_dir), "C1", cols, run_ts)


def biller_fee_share_cost(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Bill payments and top-ups: half the service fee goes to the biller when off-us."""
    cols = ["transactiondomain", "total_cost_before_vat", "total_cost_after_vat"]
    return cost_rule_report(_tables(spark, source_dir), "C2", cols, run_ts)


def bank_transfer_cost(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Bank payments: core banking fee of each item plus the parent payment's discount."""
    cols = ["corepay_fees", "discount", "entity", "protocol", "price", "total_cost_before_vat",
            "total_cost_after_vat"]
    return cost_rule_report(_tables(spark, source_dir), "C3", cols, run_ts)


def business_deposit_cost(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Business deposits: fee discounts granted plus the scheme fee."""
    cols = ["scheme_fee", "employee_discount", "transaction_discount", "discount", "total_cost_before_vat",
            "total_cost_after_vat"]
    return cost_rule_report(_tables(spark, source_dir), "C4", cols, run_ts)


def cost_ledger(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """The four cost rules united, one row per distinct (transaction row, cost columns)."""
    return cost_ledger_rows(_tables(spark, source_dir), run_ts).select(
        "id", "txndetailsid", "rule_id", *COST_COLUMNS
    )


# --------------------------------------------------------------- revenue rules

_TOTALS = ["total_revenue_before_vat", "total_revenue_after_vat"]


def bank_transfer_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-reversed bank payments: each item's bank fee with the parent payment's VAT."""
    cols = ["bank_vat", "total_vat", "bank_fees", *_TOTALS]
    return revenue_rule_report(_tables(spark, source_dir), "R1", cols)


def business_deposit_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business deposits: employee and transaction fees, both VAT multipliers added."""
    cols = ["employee_vat", "transaction_vat", "total_vat", "employee_fees", "transaction_fees", *_TOTALS]
    return revenue_rule_report(_tables(spark, source_dir), "R2", cols)


def payroll_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll deposits: employee and transaction fees, both VAT multipliers added."""
    cols = ["employee_vat", "transaction_vat", "total_vat", "employee_fees", "transaction_fees", *_TOTALS]
    return revenue_rule_report(_tables(spark, source_dir), "R3", cols)


def subscription_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-reversed business subscription payments: the transaction amount."""
    return revenue_rule_report(_tables(spark, source_dir), "R4", _TOTALS)


def p2p_interchange_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outgoing P2P transfers: interchange earned on off-us credit transfers."""
    return revenue_rule_report(_tables(spark, source_dir), "R5", _TOTALS)


def atm_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """ATM types: service fee, plus interchange on credited transactions with service fees."""
    return revenue_rule_report(_tables(spark, source_dir), "R6", _TOTALS)


def biller_service_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill payments and top-ups: the service fee charged."""
    return revenue_rule_report(_tables(spark, source_dir), "R7", _TOTALS)


def virtual_card_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Virtual card creation fees: the transaction amount, reversed or not."""
    return revenue_rule_report(_tables(spark, source_dir), "R8", _TOTALS)


def advance_redemption_fee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-advance deposit redemptions: the service fee when the transaction carries service fees."""
    return revenue_rule_report(_tables(spark, source_dir), "R9", _TOTALS)


def revenue_ledger(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """The nine revenue rules united, one row per distinct (transaction row, revenue columns)."""
    return revenue_ledger_rows(_tables(spark, source_dir), run_ts).select(
        "id", "txndetailsid", "rule_id", *REVENUE_COLUMNS
    )


# ------------------------------------------------------------------ routing


def billable_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction rows with status posted or pending advice, all columns unchanged."""
    return filters.billable(_tables(spark, source_dir).txns)


def rule_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each billable row with the cost rule and revenue rule its type and reversal flag select."""
    return filters.rule_routing(_tables(spark, source_dir).txns)


def reversal_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billable bank-payment and subscription rows that earn nothing because reversed or unknown."""
    return filters.reversal_exclusions(_tables(spark, source_dir).txns)


# ------------------------------------------------------------------ lookups


def scheme_rate_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.scheme_rate_match(t.txns, t.scheme_fees)


def bank_transfer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.bank_transfer_details(t.txns, t.bank_transfers, t.bank_payouts)


def effective_processing_rate(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.effective_processing_rate(t.txns, t.processor_prices, run_ts)


def payout_details(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.payout_details(t.txns, t.disbursements)


def current_wallet_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.current_wallet_lookup(t.txns, t.wallets)


def employee_at_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.employee_at_time(t.txns, t.wallets, t.staff)


def client_from_json(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.client_from_json(t.txns, t.clients)


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.date_keys(t.txns, t.dates)


def time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.time_keys(t.txns, t.times)


def profile_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return lookups.profile_lookup(t.txns, t.wallets, t.profiles)
