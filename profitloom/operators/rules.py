"""Cost and revenue rules and the two ledgers they form.

Every billable transaction of a priced type is enriched with the lookups its
rules need:

* fee details - bank transfer items with their parent payment for bank payments,
  disbursement lines for business deposits and payroll - through one keyed left
  join of these three types alone; the rows of all other types don't enter it;
* scheme fees and processor prices, fixed-size rate cards, by broadcast.

Each rule then derives its measures from the same enriched rows, and a ledger
keeps one row per distinct (transaction row, ledger values), as a duplicate
removing union of the rules does. Lookups a rule does not use can only repeat
its rows identically, and those repeats collapse in that distinct.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, row_digest
from ..functions.money import LEDGER, MONEY, RATE, d2, u, z
from ..sources.tables import TXN_COLUMN_NAMES, SourceTables
from .filters import (
    COST_RULE_TYPES,
    PRICED_TYPES,
    REVENUE_RULE_TYPES,
    SCHEME_FEE_TYPES,
    SEND_BANK_PAYMENT,
    SEND_SME_DEPOSIT,
    SEND_SME_PAYROLL_DEPOSIT,
    cost_rule,
    is_billable,
    is_off_us,
    revenue_rule,
)
from .lookups import bank_items, effective_prices, payout_lines, price_period_cond
from .skew import left_lookup, zero_salt

# Columns that identify a transaction row in the ledgers' distinct. The JSON
# client details can be several KB; they are compared through their SHA-256
# digest so that the distinct shuffles 32 bytes instead of the text.
ROW_IDENTITY = [c for c in TXN_COLUMN_NAMES if c != "clientdetails"] + ["clientdetails_sha256"]

COST_COLUMNS = [
    "meeza_processing_fees",
    "corepay_fees",
    "total_fees_cost_before_vat",
    "total_fees_cost_after_vat",
    "employee_discount",
    "transaction_discount",
    "discount",
    "entity",
    "protocol",
    "price",
    "total_cost_before_vat",
    "total_cost_after_vat",
]

REVENUE_COLUMNS = [
    "employee_vat",
    "transaction_vat",
    "bank_vat",
    "total_vat",
    "employee_fees",
    "transaction_fees",
    "bank_fees",
    "total_revenue_before_vat",
    "total_revenue_after_vat",
]

HALF = Decimal("0.5")

# Types whose fees come with details of their own: bank items, or disbursement lines.
DETAILED_TYPES = [SEND_BANK_PAYMENT, SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT]
DETAIL_COLUMNS = {
    "corepayfees": MONEY, "bank_fee": MONEY, "payout_discount": MONEY, "payout_vat": RATE, "efee": MONEY,
    "tfee": MONEY, "ediscount": MONEY, "tdiscount": MONEY, "evat": RATE, "tvat": RATE,
}


def _fee_details(tables: SourceTables) -> DataFrame:
    """Bank items (keyed 'B|' + details id) and payout lines (keyed 'D|' + reference) as one lookup."""
    bank = bank_items(tables.bank_transfers, tables.bank_payouts)
    lines = payout_lines(tables.disbursements)
    bank_cols = ["corepayfees", "bank_fee", "payout_discount", "payout_vat"]
    line_cols = ["efee", "tfee", "ediscount", "tdiscount", "evat", "tvat"]
    bank_rows = bank.select(
        F.concat(F.lit("B|"), F.col("b_detailsid")).alias("fd_key"),
        *bank_cols,
        *[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in line_cols],
    )
    line_rows = lines.select(
        F.concat(F.lit("D|"), F.col("d_reference")).alias("fd_key"),
        *[F.lit(None).cast(bank.schema[c].dataType).alias(c) for c in bank_cols],
        *line_cols,
    )
    return bank_rows.unionByName(line_rows)


def priced_rows(
    tables: SourceTables, run_ts: str | datetime = DEFAULT_RUN_TS, types: list[str] | None = None
) -> DataFrame:
    """Billable transactions of the priced types with every lookup the fee rules use."""
    types = types or PRICED_TYPES
    txns = tables.txns.where(is_billable())
    rows = txns.select(
        *[c for c in TXN_COLUMN_NAMES if c != "clientdetails"],
        F.sha2(F.col("clientdetails"), 256).alias("clientdetails_sha256"),
    )
    plain = [t for t in types if t not in DETAILED_TYPES]
    detailed = [t for t in types if t in DETAILED_TYPES]
    parts = []
    if plain:
        parts.append(rows.where(F.col("txntype").isin(plain)))
    if detailed:
        key = F.when(F.col("txntype") == SEND_BANK_PAYMENT, F.concat(F.lit("B|"), F.col("txndetailsid"))).otherwise(
            F.concat(F.lit("D|"), F.col("transactionreference"))
        )
        keyed = rows.where(F.col("txntype").isin(detailed)).withColumn("detail_key", key)
        parts.append(left_lookup(keyed, _fee_details(tables), [("detail_key", "fd_key")]).drop("detail_key", "fd_key"))
    missing = [] if detailed else [F.lit(None).cast(t).alias(c) for c, t in DETAIL_COLUMNS.items()]
    rows = parts[0].select("*", *missing) if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    fees = tables.scheme_fees.select(
        F.col("transactiontype").alias("f_type"),
        F.col("transactiondomain").alias("f_domain"),
        F.col("amount").alias("fee"),
        F.col("vat").alias("fee_vat"),
    )
    rows = left_lookup(
        rows,
        fees,
        [("txntype", "f_type"), ("transactiondomain", "f_domain")],
        F.col("txntype").isin(SCHEME_FEE_TYPES),
        fixed_size=True,
    )
    return left_lookup(
        rows,
        effective_prices(tables.processor_prices),
        [("txntype", "pp_type")],
        (F.col("txntype") == SEND_BANK_PAYMENT) & price_period_cond("transaction_createdat_local", run_ts),
        fixed_size=True,
    )


def _debit() -> Column:
    return F.lower(F.col("interchangeaction")) == "debit"


def _credit() -> Column:
    return F.lower(F.col("interchangeaction")) == "credit"


def _amount() -> Column:
    return F.col("amount").cast(LEDGER)


def _zero() -> Column:
    return F.lit(0).cast(LEDGER)


def _null(typ: str = LEDGER) -> Column:
    return F.lit(None).cast(typ)


def cost_measures(rule: str) -> dict[str, Column]:
    """The twelve cost ledger columns of one cost rule, plus ``scheme_fee`` and ``fee_after_vat``."""
    fee, vat = F.col("fee"), F.col("fee_vat")
    ia = F.col("interchange_amount")
    fee_after_vat = d2(vat * fee)
    zero = _zero()
    if rule == "C1":
        before = F.when(_debit(), d2(ia) + d2(fee)).otherwise(d2(fee))
        after = F.when(_debit(), d2(ia) + fee_after_vat).otherwise(d2(fee))
        m = dict(
            meeza_processing_fees=fee, corepay_fees=zero, total_fees_cost_before_vat=d2(fee),
            total_fees_cost_after_vat=fee_after_vat, employee_discount=zero, transaction_discount=zero,
            discount=zero, entity=_null("string"), protocol=_null("string"), price=zero,
            total_cost_before_vat=before, total_cost_after_vat=after,
        )
    elif rule == "C2":
        share = F.when(is_off_us(), F.col("service_fees") * F.lit(HALF)).otherwise(F.lit(0))
        m = dict(
            meeza_processing_fees=zero, corepay_fees=zero, total_fees_cost_before_vat=zero,
            total_fees_cost_after_vat=zero, employee_discount=zero, transaction_discount=zero,
            discount=zero, entity=_null("string"), protocol=_null("string"), price=zero,
            total_cost_before_vat=share, total_cost_after_vat=share,
        )
    elif rule == "C3":
        corepay = z(F.col("corepayfees"))
        discount = z(F.col("payout_discount"))
        m = dict(
            meeza_processing_fees=zero, corepay_fees=corepay, total_fees_cost_before_vat=corepay,
            total_fees_cost_after_vat=corepay, employee_discount=zero, transaction_discount=zero,
            discount=discount, entity=F.col("entity"), protocol=F.col("protocol"), price=F.col("price"),
            total_cost_before_vat=corepay + discount, total_cost_after_vat=corepay + discount,
        )
    elif rule == "C4":
        ed, td = F.col("ediscount"), F.col("tdiscount")
        discounts = z(ed) + z(td)
        m = dict(
            meeza_processing_fees=fee, corepay_fees=zero, total_fees_cost_before_vat=d2(fee),
            total_fees_cost_after_vat=fee_after_vat, employee_discount=z(ed), transaction_discount=z(td),
            discount=F.coalesce(ed + td, F.lit(0)), entity=_null("string"), protocol=_null("string"),
            price=_null(), total_cost_before_vat=discounts + d2(fee), total_cost_after_vat=discounts + fee_after_vat,
        )
    else:
        raise ValueError(f"unknown cost rule {rule}")
    m["scheme_fee"] = fee
    m["fee_after_vat"] = fee_after_vat
    return {k: (v if k in ("entity", "protocol") else v.cast(LEDGER)) for k, v in m.items()}


def revenue_measures(rule: str) -> dict[str, Column]:
    """The nine revenue ledger columns of one revenue rule."""
    zero = _zero()
    ia, sf = F.col("interchange_amount"), F.col("service_fees")
    blank = dict(employee_vat=zero, transaction_vat=zero, bank_vat=zero, total_vat=zero,
                 employee_fees=zero, transaction_fees=zero, bank_fees=zero)
    if rule == "R1":
        fee = z(F.col("bank_fee"))
        vat = F.col("payout_vat")
        m = {**blank, "bank_vat": z(vat, RATE), "total_vat": z(vat, RATE), "bank_fees": fee,
             "total_revenue_before_vat": fee, "total_revenue_after_vat": fee * u(vat)}
    elif rule in ("R2", "R3"):
        efee, tfee, evat, tvat = F.col("efee"), F.col("tfee"), F.col("evat"), F.col("tvat")
        fees = z(efee) + z(tfee)
        m = {**blank, "employee_vat": z(evat, RATE), "transaction_vat": z(tvat, RATE),
             "total_vat": z(evat, RATE) + z(tvat, RATE),
             "employee_fees": z(efee) if rule == "R2" else efee,
             "transaction_fees": z(tfee) if rule == "R2" else tfee,
             "total_revenue_before_vat": fees, "total_revenue_after_vat": (u(evat) + u(tvat)) * fees}
    elif rule == "R4":
        v = z(_amount(), LEDGER)
        m = {**blank, "total_revenue_before_vat": v, "total_revenue_after_vat": v}
    elif rule == "R5":
        v = F.when(_credit() & is_off_us(), ia).otherwise(F.lit(0))
        m = {**blank, "total_revenue_before_vat": v, "total_revenue_after_vat": v}
    elif rule == "R6":
        v = F.when(_credit() & F.col("hasservicefees"), ia + sf).otherwise(z(sf))
        m = {**blank, "total_revenue_before_vat": v, "total_revenue_after_vat": v}
    elif rule == "R7":
        m = {**blank, "total_revenue_before_vat": sf, "total_revenue_after_vat": sf}
    elif rule == "R8":
        m = {**blank, "total_revenue_before_vat": _amount(), "total_revenue_after_vat": _amount()}
    elif rule == "R9":
        v = F.when(F.col("hasservicefees"), sf).otherwise(F.lit(0))
        m = {**blank, "total_revenue_before_vat": v, "total_revenue_after_vat": v}
    else:
        raise ValueError(f"unknown revenue rule {rule}")
    return {k: v.cast(LEDGER) for k, v in m.items()}


def _case_by_rule(rule_col: Column, per_rule: dict[str, dict[str, Column]], name: str) -> Column:
    expr = None
    for rule, cols in per_rule.items():
        expr = F.when(rule_col == rule, cols[name]) if expr is None else expr.when(rule_col == rule, cols[name])
    return expr


def distinct_rows(df: DataFrame, value_cols: list[str]) -> DataFrame:
    return df.dropDuplicates(ROW_IDENTITY + ["rule_id"] + value_cols)


def cost_rows(priced: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Cost ledger rows (before the distinct) of the given cost rules."""
    rules = rules or list(COST_RULE_TYPES)
    per_rule = {r: cost_measures(r) for r in rules}
    rule_col = cost_rule()
    rows = priced.withColumn("rule_id", rule_col).where(F.col("rule_id").isin(rules))
    # The scheme cost rule needs a scheme fee row; the other rules keep rows without one.
    rows = rows.where(~((F.col("rule_id") == "C1") & F.col("f_type").isNull()))
    cols = COST_COLUMNS + ["scheme_fee", "fee_after_vat"]
    return rows.select(
        *ROW_IDENTITY, "rule_id", *[_case_by_rule(F.col("rule_id"), per_rule, c).alias(c) for c in cols]
    )


def revenue_rows(priced: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Revenue ledger rows (before the distinct) of the given revenue rules."""
    rules = rules or list(REVENUE_RULE_TYPES)
    per_rule = {r: revenue_measures(r) for r in rules}
    rows = priced.withColumn("rule_id", revenue_rule()).where(F.col("rule_id").isin(rules))
    return rows.select(
        *ROW_IDENTITY, "rule_id", *[_case_by_rule(F.col("rule_id"), per_rule, c).alias(c) for c in REVENUE_COLUMNS]
    )


def cost_ledger_rows(tables: SourceTables, run_ts: str | datetime = DEFAULT_RUN_TS,
                     priced: DataFrame | None = None) -> DataFrame:
    """The cost ledger with all row-identity columns: one row per distinct (row, 12 cost columns)."""
    priced = priced if priced is not None else priced_rows(tables, run_ts)
    return distinct_rows(cost_rows(priced), COST_COLUMNS)


def revenue_ledger_rows(tables: SourceTables, run_ts: str | datetime = DEFAULT_RUN_TS,
                        priced: DataFrame | None = None) -> DataFrame:
    """The revenue ledger with all row-identity columns: one row per distinct (row, 9 revenue columns)."""
    priced = priced if priced is not None else priced_rows(tables, run_ts)
    return distinct_rows(revenue_rows(priced), REVENUE_COLUMNS)


def distinct_totals(rows: DataFrame, value_cols: list[str], before: str, after: str, prefix: str) -> DataFrame:
    """(details id, before-VAT, after-VAT) of each distinct ledger row whose details id is set.

    The rows are told apart by their digests, so that the distinct shuffles a
    few dozen bytes of each instead of all its columns. It shuffles them by the
    columns that ``attach_ledgers`` joins by, which then leaves them in place.
    """
    key, salt = f"{prefix}_dk", f"{prefix}_salt"
    return rows.where(F.col("txndetailsid").isNotNull()).select(
        F.col("txndetailsid").alias(key),
        F.col(before).alias(f"{prefix}_before"),
        F.col(after).alias(f"{prefix}_after"),
        row_digest(ROW_IDENTITY + ["rule_id"] + value_cols).alias("_row"),
    ).withColumn(salt, zero_salt(key)).repartition(key, salt).distinct().drop("_row")


def cost_totals(priced: DataFrame) -> DataFrame:
    """The cost ledger's totals by details id: c_dk, c_before, c_after."""
    return distinct_totals(cost_rows(priced), COST_COLUMNS, "total_cost_before_vat", "total_cost_after_vat", "c")


def revenue_totals(priced: DataFrame) -> DataFrame:
    """The revenue ledger's totals by details id: v_dk, v_before, v_after."""
    return distinct_totals(revenue_rows(priced), REVENUE_COLUMNS, "total_revenue_before_vat", "total_revenue_after_vat", "v")


def cost_rule_report(tables: SourceTables, rule: str, columns: list[str],
                     run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One cost rule alone: one row per distinct (source row, output values)."""
    priced = priced_rows(tables, run_ts, COST_RULE_TYPES[rule])
    rows = cost_rows(priced, [rule])
    return distinct_rows(rows, columns).select("id", "txndetailsid", *columns)


def revenue_rule_report(tables: SourceTables, rule: str, columns: list[str],
                        run_ts: str | datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One revenue rule alone: one row per distinct (source row, output values)."""
    priced = priced_rows(tables, run_ts, REVENUE_RULE_TYPES[rule])
    rows = revenue_rows(priced, [rule])
    return distinct_rows(rows, columns).select("id", "txndetailsid", *columns)
