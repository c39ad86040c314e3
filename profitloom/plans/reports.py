"""Reports over the fact: profit by day, month, type, client, wallet, product, hour and more.

Each report builds the fact in the same plan (``fact_rows``) rather than
reading a published table, so it reflects the current sources. All sums of
money are exact decimals; fan-out rows of a transaction are all counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS
from ..functions.money import CENTS, LEDGER
from ..operators.filters import BILL_PAYMENT, COST_RULE_TYPES, PENDING_ADVICE, TOP_UP
from ..operators.measures import transaction_measures as measures_of
from ..operators.rules import (
    COST_COLUMNS,
    REVENUE_COLUMNS,
    cost_ledger_rows,
    cost_rows,
    distinct_rows,
    priced_rows,
    revenue_ledger_rows,
    revenue_rows,
)
from ..operators.skew import having, left_lookup
from ..sources.tables import SourceTables
from .fact import build_fact

RunTs = str | datetime


def fact_rows(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """The fact of a full build with default settings, as a lazy DataFrame."""
    return build_fact(SourceTables(spark, source_dir), run_ts)


def _money_sum(col: str, alias: str) -> F.Column:
    return F.sum(F.col(col)).cast(CENTS).alias(alias)


def daily_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost, revenue and profit per transaction creation date key."""
    f = fact_rows(spark, source_dir)
    return f.groupBy("date_txn_created_key").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_key").alias("transactions"),
        _money_sum("total_cost_before_vat", "cost_before_vat"),
        _money_sum("total_revenue_before_vat", "revenue_before_vat"),
        _money_sum("total_cost_after_vat", "cost_after_vat"),
        _money_sum("total_revenue_after_vat", "revenue_after_vat"),
        _money_sum("total_profit", "profit"),
    )


def _profit_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_key").alias("transactions"),
        _money_sum("total_revenue_before_vat", "revenue"),
        _money_sum("total_cost_before_vat", "cost"),
        _money_sum("total_profit", "profit"),
    )


def type_month_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit per transaction type; an id delivered under two types counts under both."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    types = tables.txns.select(F.col("id").alias("t_id"), "txntype").distinct()
    joined = left_lookup(f, types, [("txn_key", "t_id")])
    joined = joined.withColumn("year_month", (F.col("date_txn_created_key") / 100).cast("int"))
    return _profit_summary(joined, ["txntype", "year_month"])


def client_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, revenue, cost and profit per business client key."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    per_client = f.groupBy("client_key").agg(
        F.countDistinct("txn_key").alias("transactions"),
        F.sum("amount").alias("amount_total"),
        _money_sum("total_revenue_before_vat", "revenue"),
        _money_sum("total_cost_before_vat", "cost"),
        _money_sum("total_profit", "profit"),
    )
    names = tables.raw("client_accounts").select(F.col("id").alias("ca_id"), "clientname")
    out = left_lookup(per_client, names, [("client_key", "ca_id")])
    return out.select("client_key", "clientname", "transactions", "amount_total", "revenue", "cost", "profit")


def wallet_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, profit and active date-key range per wallet version key."""
    f = fact_rows(spark, source_dir)
    return f.groupBy("wallet_key").agg(
        F.countDistinct("txn_key").alias("transactions"),
        _money_sum("total_revenue_before_vat", "revenue"),
        _money_sum("total_cost_before_vat", "cost"),
        _money_sum("total_profit", "profit"),
        F.min("date_txn_created_key").alias("first_date_key"),
        F.max("date_txn_created_key").alias("last_date_key"),
    )


def partner_profile_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit per wallet product and partner through the fact's profile key."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    profiles = tables.profiles.select(F.col("id").alias("wp_id"), "walletprofileid", "partnerid")
    joined = left_lookup(f, profiles, [("profile_key", "wp_id")], fixed_size=True)
    return _profit_summary(joined, ["walletprofileid", "partnerid"])


def employee_transaction_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit of employee transactions compared with all others."""
    return _profit_summary(fact_rows(spark, source_dir), ["is_employee"])


def hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity and profit by hour of day of transaction creation."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    hours = tables.raw("day_times").select(
        F.col("time_id").cast("int").alias("dt_id"), F.col("hour_of_day").cast("int").alias("hour_of_day")
    )
    joined = left_lookup(f, hours, [("time_txn_created_key", "dt_id")], fixed_size=True)
    return joined.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_key").alias("transactions"),
        F.sum("amount").alias("amount_total"),
        _money_sum("total_profit", "profit"),
    )


def _calendar(tables: SourceTables) -> DataFrame:
    return tables.raw("calendar_days").select(
        F.col("date_id").cast("int").alias("cd_id"),
        F.col("full_date").alias("cal_date"),
        F.col("calendar_year").cast("int").alias("calendar_year"),
        F.col("month_of_year").cast("int").alias("month_of_year"),
    )


def monthly_vat_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """VAT paid on costs and charged on revenue per calendar month, with the net."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    joined = left_lookup(f, _calendar(tables), [("date_txn_created_key", "cd_id")], fixed_size=True)
    joined = joined.withColumn("year_month", F.col("calendar_year") * 100 + F.col("month_of_year"))
    out = joined.groupBy("year_month").agg(
        F.sum(F.col("total_cost_after_vat") - F.col("total_cost_before_vat")).alias("cost_vat"),
        F.sum(F.col("total_revenue_after_vat") - F.col("total_revenue_before_vat")).alias("revenue_vat"),
    )
    return out.select(
        "year_month",
        F.col("cost_vat").cast(CENTS).alias("cost_vat"),
        F.col("revenue_vat").cast(CENTS).alias("revenue_vat"),
        (F.col("revenue_vat") - F.col("cost_vat")).cast(CENTS).alias("net_vat"),
    )


def profit_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit rolled up month -> year -> all, by transaction creation date."""
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    joined = left_lookup(f, _calendar(tables), [("date_txn_created_key", "cd_id")], fixed_size=True)
    # One rollup pass over the fact. Rows without a calendar date form NULL-year
    # groups at the month and year levels, which are dropped: they only count
    # in the grand total (calendar years are never NULL for a dated row).
    rolled = joined.rollup("calendar_year", "month_of_year").agg(
        F.countDistinct("txn_key").alias("transactions"),
        _money_sum("total_profit", "profit"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, F.lit("month")).when(F.col("gid") == 1, F.lit("year")).otherwise(F.lit("all"))
    return rolled.where((F.col("gid") == 3) | F.col("calendar_year").isNotNull()).select(
        level.alias("rollup_level"), "calendar_year", "month_of_year", "transactions", "profit"
    )


def running_daily_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily profit and its running total in date order.

    The daily series has one row per calendar date, so the running sum runs
    over a small, bounded input (days, not transactions).
    """
    tables = SourceTables(spark, source_dir)
    f = build_fact(tables)
    per_key = f.where(F.col("date_txn_created_key").isNotNull()).groupBy("date_txn_created_key").agg(
        F.sum("total_profit").alias("daily")
    )
    days = left_lookup(per_key, _calendar(tables), [("date_txn_created_key", "cd_id")], fixed_size=True)
    days = days.where(F.col("cal_date").isNotNull()).groupBy("cal_date").agg(F.sum("daily").alias("daily"))
    w = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        F.col("cal_date").alias("full_date"),
        F.col("daily").cast(CENTS).alias("daily_profit"),
        F.sum("daily").over(w).cast(CENTS).alias("cumulative_profit"),
    )


def top_wallets_by_revenue(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` wallet keys earning the most revenue, ties by key; the limit is the report."""
    f = fact_rows(spark, source_dir).where(F.col("wallet_key").isNotNull())
    per_wallet = f.groupBy("wallet_key").agg(
        F.sum("total_revenue_before_vat").cast(CENTS).alias("revenue"),
        F.sum("total_profit").cast(CENTS).alias("profit"),
        F.countDistinct("txn_key").alias("transactions"),
    )
    ranked = per_wallet.orderBy(F.desc("revenue"), F.asc("wallet_key")).limit(top)
    w = Window.orderBy(F.desc("revenue"), F.asc("wallet_key"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("revenue_rank"), "wallet_key", "revenue", "profit", "transactions"
    )


def cost_components_monthly(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Cost breakdown per cost rule and creation month, from the cost ledger."""
    ledger = cost_ledger_rows(SourceTables(spark, source_dir), run_ts)
    ym = (F.year("transaction_createdat_local") * 100 + F.month("transaction_createdat_local")).cast("int")
    cols = ["meeza_processing_fees", "corepay_fees", "employee_discount", "transaction_discount", "discount",
            "total_cost_before_vat", "total_cost_after_vat"]
    return ledger.withColumn("year_month", ym).groupBy("rule_id", "year_month").agg(
        F.count(F.lit(1)).alias("ledger_rows"), *[F.sum(c).cast(LEDGER).alias(c) for c in cols]
    )


def pending_advice_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and profit booked on transactions still pending advice, per creation date key."""
    tables = SourceTables(spark, source_dir)
    pending = tables.txns.where(F.col("transactionstatus") == PENDING_ADVICE).select("id")
    # Fact rows never mix transactions, so those of the pending ones are built from their rows alone.
    f = build_fact(tables, txns=having(tables.txns, "id", pending))
    return f.groupBy("date_txn_created_key").agg(
        F.countDistinct("txn_key").alias("transactions"),
        _money_sum("total_revenue_before_vat", "revenue"),
        _money_sum("total_cost_before_vat", "cost"),
        _money_sum("total_profit", "profit"),
    )


def employee_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with their client and employee keys and the employee flag."""
    return fact_rows(spark, source_dir).select("txn_key", "client_key", "employee_key", "is_employee")


def transaction_measures(spark: SparkSession, source_dir: str, run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Every transaction row with both ledgers attached: rounded totals and profit per group."""
    tables = SourceTables(spark, source_dir)
    priced = priced_rows(tables, run_ts)
    return measures_of(tables.txns, cost_ledger_rows(tables, run_ts, priced),
                       revenue_ledger_rows(tables, run_ts, priced))


def biller_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit of bill payments and top-ups alone: biller fee share as cost, service fee as revenue."""
    tables = SourceTables(spark, source_dir)
    priced = priced_rows(tables, DEFAULT_RUN_TS, COST_RULE_TYPES["C2"])
    cost = distinct_rows(cost_rows(priced, ["C2"]), COST_COLUMNS)
    revenue = distinct_rows(revenue_rows(priced, ["R7"]), REVENUE_COLUMNS)
    bills = tables.txns.where(F.col("txntype").isin(BILL_PAYMENT, TOP_UP))
    return measures_of(bills, cost, revenue)
