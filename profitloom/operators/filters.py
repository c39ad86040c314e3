"""Transaction predicates and the routing of transaction types to fee rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statuses whose transactions earn or cost money (exact, case-sensitive).
BILLABLE_STATUSES = ["TransactionStatus_POSTED", "TransactionStatus_PENDING_ADVICE"]
PENDING_ADVICE = "TransactionStatus_PENDING_ADVICE"

OFF_US = "TransactionDomains_OFF_US"


def txn_type(name: str) -> str:
    return "TransactionTypes_" + name


# Transaction types named by the fee rules, without their 'TransactionTypes_' prefix.
RECEIVE_P2P = txn_type("RECEIVE_P2P")
ATM_CASH_OUT = txn_type("ATM_CASH_OUT")
ATM_CASH_IN = txn_type("ATM_CASH_IN")
RECEIVE_AGENT_CASH_IN = txn_type("RECEIVE_AGENT_CASH_IN")
RECEIVE_DEPOSIT = txn_type("RECEIVE_DEPOSIT")
RECEIVE_EXPAYNET = txn_type("RECEIVE_EXPAYNET")
BILL_PAYMENT = txn_type("BILL_PAYMENT")
TOP_UP = txn_type("TOP_UP")
SEND_BANK_PAYMENT = txn_type("SEND_BANK_PAYMENT")
SEND_SME_DEPOSIT = txn_type("SEND_SME_DEPOSIT")
SEND_SME_PAYROLL_DEPOSIT = txn_type("SEND_SME_PAYROLL_DEPOSIT")
SEND_SME_SUBSCRIPTION_PAYMENT = txn_type("SEND_SME_SUBSCRIPTION_PAYMENT")
SEND_P2P = txn_type("SEND_P2P")
ATM_CASH_OUT_REVERSAL = txn_type("ATM_CASH_OUT_REVERSAL")
ATM_CASH_IN_REVERSAL = txn_type("ATM_CASH_IN_REVERSAL")
CREATE_VCN_FEES = txn_type("CREATE_VCN_FEES")
SEND_REDEEM_SME_INADVANCE_DEPOSIT = txn_type("SEND_REDEEM_SME_INADVANCE_DEPOSIT")

# Cost rules: rule id -> transaction types it prices.
COST_RULE_TYPES: dict[str, list[str]] = {
    "C1": [RECEIVE_P2P, ATM_CASH_OUT, ATM_CASH_IN, RECEIVE_AGENT_CASH_IN, RECEIVE_DEPOSIT, RECEIVE_EXPAYNET],
    "C2": [BILL_PAYMENT, TOP_UP],
    "C3": [SEND_BANK_PAYMENT],
    "C4": [SEND_SME_DEPOSIT],
}

# Revenue rules: rule id -> transaction types it prices.
REVENUE_RULE_TYPES: dict[str, list[str]] = {
    "R1": [SEND_BANK_PAYMENT],
    "R2": [SEND_SME_DEPOSIT],
    "R3": [SEND_SME_PAYROLL_DEPOSIT],
    "R4": [SEND_SME_SUBSCRIPTION_PAYMENT],
    "R5": [SEND_P2P],
    "R6": [ATM_CASH_OUT, ATM_CASH_IN, ATM_CASH_OUT_REVERSAL, ATM_CASH_IN_REVERSAL],
    "R7": [BILL_PAYMENT, TOP_UP],
    "R8": [CREATE_VCN_FEES],
    "R9": [SEND_REDEEM_SME_INADVANCE_DEPOSIT],
}

# Revenue rules that skip reversed transactions (a NULL flag counts as reversed).
NOT_REVERSED_RULES = {"R1", "R4"}

COST_TYPES = [t for ts in COST_RULE_TYPES.values() for t in ts]
REVENUE_TYPES = [t for ts in REVENUE_RULE_TYPES.values() for t in ts]
PRICED_TYPES = sorted(set(COST_TYPES) | set(REVENUE_TYPES))

# Types whose cost needs a scheme fee row (C1 drops rows without one, C4 keeps them).
SCHEME_FEE_TYPES = COST_RULE_TYPES["C1"] + COST_RULE_TYPES["C4"]


def is_billable(status: Column | None = None) -> Column:
    """Status posted or pending advice; NULL and other statuses are false."""
    status = F.col("transactionstatus") if status is None else status
    return F.coalesce(status.isin(BILLABLE_STATUSES), F.lit(False))


def billable(txns: DataFrame) -> DataFrame:
    """Keep the transaction rows that can earn or cost money."""
    return txns.where(F.col("transactionstatus").isin(BILLABLE_STATUSES))


def not_reversed(flag: Column | None = None) -> Column:
    """True only for an explicit false flag."""
    flag = F.col("isreversedflag") if flag is None else flag
    return F.coalesce(~flag, F.lit(False))


def is_off_us(domain: Column | None = None) -> Column:
    domain = F.col("transactiondomain") if domain is None else domain
    return F.coalesce(domain == F.lit(OFF_US), F.lit(False))


def _rule_case(types: dict[str, list[str]], type_col: Column, guard: dict[str, Column] | None = None) -> Column:
    guard = guard or {}
    expr = None
    for rule, rule_types in types.items():
        cond = type_col.isin(rule_types)
        if rule in guard:
            cond = cond & guard[rule]
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr.otherwise(F.lit(None).cast("string"))


def cost_rule(type_col: Column | None = None) -> Column:
    """Cost rule id of a transaction type, NULL when no cost rule applies."""
    type_col = F.col("txntype") if type_col is None else type_col
    return _rule_case(COST_RULE_TYPES, type_col)


def revenue_rule(type_col: Column | None = None, flag: Column | None = None) -> Column:
    """Revenue rule id; bank payments and subscriptions need an explicit false reversal flag."""
    type_col = F.col("txntype") if type_col is None else type_col
    guard = {r: not_reversed(flag) for r in NOT_REVERSED_RULES}
    return _rule_case(REVENUE_RULE_TYPES, type_col, guard)


def rule_routing(txns: DataFrame) -> DataFrame:
    """Each billable row with its cost rule and revenue rule."""
    return billable(txns).select("id", "txntype", cost_rule().alias("cost_rule"), revenue_rule().alias("revenue_rule"))


def reversal_exclusions(txns: DataFrame) -> DataFrame:
    """Billable bank-payment and subscription rows that earn nothing because of their reversal flag."""
    return billable(txns).where(
        F.col("txntype").isin(SEND_BANK_PAYMENT, SEND_SME_SUBSCRIPTION_PAYMENT) & ~not_reversed()
    ).select("id", "txntype", "isreversedflag", "amount")
