"""Diagnostics of the sources and of the fact: gaps, conflicts, fan-out and reconciliation.

These jobs explain why a transaction earns nothing, resolves to no key, or
splits into several fact rows. Each reads whole tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, ts_literal
from ..functions.keys import client_ref, json_is_object
from ..functions.money import MONEY
from ..operators import lookups
from ..operators.filters import (
    COST_RULE_TYPES,
    SEND_BANK_PAYMENT,
    SEND_SME_DEPOSIT,
    SEND_SME_PAYROLL_DEPOSIT,
    billable,
    is_billable,
)
from ..operators.rules import ROW_IDENTITY, cost_totals, priced_rows, revenue_totals
from ..operators.skew import left_lookup
from ..sources.fee_text import parse_decimal_text
from ..sources.tables import TXN_COLUMN_NAMES, WALLETS, SourceTables
from .corrections import late_rows, ledger_changes
from .fact import build_fact

RunTs = str | datetime


def _distinct_versions(txns: DataFrame) -> DataFrame:
    """Distinct transaction rows (all 18 columns), the JSON text compared by digest."""
    return txns.select(
        *[c for c in TXN_COLUMN_NAMES if c != "clientdetails"],
        F.sha2(F.col("clientdetails"), 256).alias("clientdetails_sha256"),
    ).dropDuplicates(ROW_IDENTITY)


def unpriced_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billable rows of scheme-fee types with no scheme fee row for their type and domain."""
    t = SourceTables(spark, source_dir)
    types = COST_RULE_TYPES["C1"] + COST_RULE_TYPES["C4"]
    rows = billable(t.txns).where(F.col("txntype").isin(types))
    fees = t.scheme_fees.select(F.col("transactiontype").alias("f_type"), F.col("transactiondomain").alias("f_domain"))
    missing = rows.join(
        F.broadcast(fees),
        (F.col("txntype") == F.col("f_type")) & (F.col("transactiondomain") == F.col("f_domain")),
        "left_anti",
    )
    return missing.groupBy("id", "txntype", "transactiondomain").agg(F.count(F.lit(1)).alias("source_rows"))


def fanout_transactions(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Transaction keys the fact splits into several rows, with the counts behind the split."""
    t = SourceTables(spark, source_dir)
    f = build_fact(t, run_ts)
    split = f.groupBy("txn_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("wallet_key").alias("wallet_keys")
    ).where(F.col("fact_rows") > 1)
    source = t.txns.groupBy(F.col("id").alias("s_id")).agg(F.count(F.lit(1)).alias("source_rows"))
    details = t.txns.where(F.col("txndetailsid").isNotNull()).select(
        F.col("id").alias("d_id"), F.col("txndetailsid").alias("d_dk")
    ).distinct()
    priced = priced_rows(t, run_ts)

    def ledger_counts(totals: DataFrame, key: str, name: str) -> DataFrame:
        per_dk = totals.groupBy(F.col(key).alias("l_dk")).agg(F.count(F.lit(1)).alias("n"))
        return details.join(per_dk, F.col("d_dk") == F.col("l_dk")).groupBy(F.col("d_id").alias(f"{name}_id")).agg(
            F.sum("n").alias(name)
        )

    # The totals have one row for each ledger row with a details id, and were shuffled for the fact already.
    cost = ledger_counts(cost_totals(priced), "c_dk", "cost_rows")
    revenue = ledger_counts(revenue_totals(priced), "v_dk", "revenue_rows")
    out = split.join(source, F.col("txn_key") == F.col("s_id"), "left")
    out = out.join(cost, F.col("txn_key") == F.col("cost_rows_id"), "left")
    out = out.join(revenue, F.col("txn_key") == F.col("revenue_rows_id"), "left")
    return out.select(
        "txn_key",
        "fact_rows",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("cost_rows", F.lit(0)).cast("bigint").alias("cost_rows"),
        F.coalesce("revenue_rows", F.lit(0)).cast("bigint").alias("revenue_rows"),
        "wallet_keys",
    )


def bank_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parent bank payment: items, matched items, fees and the discount charged per item."""
    t = SourceTables(spark, source_dir)
    items = t.bank_transfers.select(
        "bankpaymentid",
        "originaltransactionid",
        "corepayfees",
        parse_decimal_text(F.col("axisfees_aibyte_transform"), MONEY, "axisfees_aibyte_transform").alias("bank_fee"),
    )
    bank_ids = t.txns.where(
        (F.col("txntype") == SEND_BANK_PAYMENT) & F.col("txndetailsid").isNotNull()
    ).select(F.col("txndetailsid").alias("m_dk")).distinct()
    items = items.join(bank_ids, F.col("originaltransactionid") == F.col("m_dk"), "left").withColumn(
        "matched", F.col("m_dk").isNotNull()
    )
    payouts = t.bank_payouts.groupBy(F.col("bankpaymentid").alias("p_id")).agg(
        F.count(F.lit(1)).alias("payout_rows"), F.sum(F.coalesce(F.col("discount"), F.lit(0))).alias("discount_sum")
    )
    per_parent = items.groupBy("bankpaymentid").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("matched"), F.lit(1))).alias("matched_items"),
        F.sum("corepayfees").cast("decimal(38,6)").alias("corepay_total"),
        F.sum("bank_fee").cast("decimal(38,6)").alias("bank_fee_total"),
    )
    out = per_parent.join(payouts, F.col("bankpaymentid") == F.col("p_id"), "left")
    return out.select(
        "bankpaymentid",
        "items",
        "matched_items",
        "corepay_total",
        "bank_fee_total",
        F.coalesce(F.col("payout_rows"), F.lit(0)).cast("bigint").alias("payout_rows"),
        (F.coalesce(F.col("discount_sum"), F.lit(0)) * F.col("items")).cast("decimal(38,6)").alias("discount_charged"),
    )


def unmatched_disbursements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disbursement lines matching no transaction, and deposit/payroll transactions without a line."""
    t = SourceTables(spark, source_dir)
    lines = t.raw("disbursement_lines").select("id", "wallettransactionreference")
    refs = t.txns.where(F.col("transactionreference").isNotNull()).select(
        F.col("transactionreference").alias("t_ref")
    ).distinct()
    orphan = lines.join(refs, F.col("wallettransactionreference") == F.col("t_ref"), "left_anti").select(
        F.lit("orphan_line").alias("side"), F.col("wallettransactionreference").alias("reference"),
        F.col("id").alias("line_id"),
    )
    deposits = billable(t.txns).where(F.col("txntype").isin(SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT))
    line_refs = lines.select(F.col("wallettransactionreference").alias("l_ref")).distinct()
    missing = deposits.select("transactionreference").distinct().join(
        line_refs, F.col("transactionreference") == F.col("l_ref"), "left_anti"
    ).select(F.lit("missing_line").alias("side"), F.col("transactionreference").alias("reference"),
             F.lit(None).cast("string").alias("line_id"))
    return orphan.unionByName(missing)


def status_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct ids and amount per (type, status), marking billable combinations."""
    t = SourceTables(spark, source_dir)
    return t.txns.groupBy("txntype", "transactionstatus").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("id").alias("distinct_ids"),
        F.sum("amount").alias("amount_total"),
    ).withColumn("billable", is_billable())


def processing_rate_overlaps(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Pairs of distinct processor price periods of one type that share an instant.

    The price table is a fixed-size rate card, so the self-join per type stays small.
    """
    t = SourceTables(spark, source_dir)
    prices = t.processor_prices.distinct().withColumn(
        "eff_end", F.coalesce(F.col("endedat"), ts_literal(run_ts))
    ).withColumn("ord", F.struct("createdat", "entity", "protocol", "price",
                                 F.col("endedat").isNull().alias("open_end"), "endedat"))
    a = prices.select(*[F.col(c).alias(f"a_{c}") for c in prices.columns])
    b = prices.select(*[F.col(c).alias(f"b_{c}") for c in prices.columns])
    pairs = a.join(
        F.broadcast(b),
        (F.col("a_transactiontype") == F.col("b_transactiontype"))
        & (F.col("a_ord") < F.col("b_ord"))
        & (F.col("a_createdat") <= F.col("b_eff_end"))
        & (F.col("b_createdat") <= F.col("a_eff_end")),
    )
    return pairs.select(
        F.col("a_transactiontype").alias("transactiontype"),
        F.col("a_entity").alias("first_entity"),
        F.col("a_price").alias("first_price"),
        F.col("a_createdat").alias("first_createdat"),
        F.col("b_entity").alias("second_entity"),
        F.col("b_price").alias("second_price"),
        F.col("b_createdat").alias("second_createdat"),
        F.greatest("a_createdat", "b_createdat").alias("overlap_start"),
        F.least("a_eff_end", "b_eff_end").alias("overlap_end"),
    )


def unresolved_client_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why client details resolve to no client: malformed JSON, no clientId, or an unknown client."""
    t = SourceTables(spark, source_dir)
    rows = t.txns.where(F.col("clientdetails").isNotNull()).select(
        "id", json_is_object(F.col("clientdetails")).alias("is_object"),
        client_ref(F.col("clientdetails")).alias("client_ref"),
    )
    clients = t.clients.select(F.col("clientid").alias("c_clientid")).distinct().withColumn("known", F.lit(True))
    rows = left_lookup(rows, clients, [("client_ref", "c_clientid")])
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("client_ref").isNull(), F.lit("no_client_id"))
        .when(F.col("known").isNull(), F.lit("unknown_client"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("id").alias("distinct_ids")
    )


def wallet_resolution_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wallets referenced by transactions with no current version, by cause."""
    t = SourceTables(spark, source_dir)
    per_wallet = t.txns.groupBy("walletdetailsid").agg(F.count(F.lit(1)).alias("transactions"))
    versions = t.wallets.groupBy(F.col("walletid").alias("w_id")).agg(
        F.max(F.coalesce(F.col("currentflag"), F.lit(False)).cast("int")).alias("has_current")
    )
    joined = per_wallet.join(versions, F.col("walletdetailsid") == F.col("w_id"), "left")
    gaps = joined.where(F.col("has_current").isNull() | (F.col("has_current") == 0))
    return gaps.select(
        "walletdetailsid",
        F.when(F.col("w_id").isNull(), F.lit("unknown_wallet")).otherwise(F.lit("no_current_version")).alias("reason"),
        "transactions",
    )


def employee_client_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee-flagged fact rows whose employee works for another client than the transaction's."""
    t = SourceTables(spark, source_dir)
    f = build_fact(t).where(F.col("is_employee"))
    staff = t.raw("staff_members").select(F.col("id").alias("s_id"), F.col("clientid").alias("employee_clientid"))
    clients = t.clients.select(F.col("id").alias("c_id"), F.col("clientid").alias("client_clientid"))
    joined = f.join(staff, F.col("employee_key") == F.col("s_id")).join(clients, F.col("client_key") == F.col("c_id"))
    return joined.where(~F.col("employee_clientid").eqNullSafe(F.col("client_clientid"))).select(
        "txn_key", "employee_key", "client_key", "employee_clientid", "client_clientid"
    )


def changed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids delivered in several differing versions, with load range and statuses."""
    t = SourceTables(spark, source_dir)
    versions = _distinct_versions(t.txns)
    return versions.groupBy(F.col("id").alias("txn_key")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaddate").alias("first_loaddate"),
        F.max("loaddate").alias("last_loaddate"),
        F.array_join(F.array_sort(F.collect_set("transactionstatus")), ",").alias("statuses"),
    ).where(F.col("versions") >= 2)


def load_batch_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load batch: rows, distinct ids, rows loaded over a day after creation, and exact repeats."""
    t = SourceTables(spark, source_dir)
    digest = t.txns.withColumn("clientdetails_sha256", F.sha2(F.col("clientdetails"), 256))
    # Exact repeats: count rows per distinct row first (pre-aggregated), then per batch.
    per_row = digest.groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    late = F.col("loaddate") > F.col("transaction_createdat_local") + F.expr("INTERVAL 24 HOURS")
    return per_row.groupBy("loaddate").agg(
        F.sum("copies").alias("row_count"),
        F.countDistinct("id").alias("distinct_ids"),
        F.sum(F.when(late, F.col("copies")).otherwise(F.lit(0))).alias("late_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeat_rows"),
    )


def lookup_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys matching more than one dimension or rate row."""
    t = SourceTables(spark, source_dir)

    def dupes(df: DataFrame, lookup: str, key) -> DataFrame:
        return df.select(key.alias("key_value")).where(F.col("key_value").isNotNull()).groupBy("key_value").agg(
            F.count(F.lit(1)).alias("row_count")
        ).where(F.col("row_count") >= 2).select(F.lit(lookup).alias("lookup"), "key_value", "row_count")

    current = t.wallets.where(F.coalesce(F.col("currentflag"), F.lit(False)))
    parts = [
        dupes(current, "current_wallet", F.col("walletid")),
        dupes(t.clients, "client", F.col("clientid")),
        dupes(t.profiles, "profile", F.concat_ws("|", "walletprofileid", "partnerid")),
        dupes(t.scheme_fees, "scheme_fee", F.concat_ws("|", "transactiontype", "transactiondomain")),
        dupes(t.bank_payouts, "bank_payout", F.col("bankpaymentid")),
    ]
    # Overlapping closed spells per mobile number, found by a sweep in start order:
    # a spell overlaps an earlier one exactly when it starts no later than the
    # latest end seen so far. No pairs are formed.
    spells = t.staff.where(
        F.col("employee_createdat_local").isNotNull() & F.col("employee_deletedat_local").isNotNull()
    )
    sweep = Window.partitionBy("employee_mobile").orderBy("employee_createdat_local").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlapping = (
        spells.withColumn("latest_end", F.max("employee_deletedat_local").over(sweep))
        .where(F.col("employee_createdat_local") <= F.col("latest_end"))
        .select(F.col("employee_mobile").alias("m"))
        .distinct()
    )
    employee = dupes(t.staff, "employee", F.col("employee_mobile")).join(
        overlapping, F.col("key_value") == F.col("m"), "left_semi"
    )
    out = parts[0]
    for p in parts[1:] + [employee]:
        out = out.unionByName(p)
    return out


def profile_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose wallet's current profile was not its profile at transaction time."""
    tables = SourceTables(spark, source_dir)
    return lookups.profile_drift(tables.txns, tables.raw(WALLETS))


def ledger_history_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose ledger rows change through later deliveries of bank items and disbursement lines."""
    return ledger_changes(SourceTables(spark, source_dir), late_rows(spark, source_dir))
