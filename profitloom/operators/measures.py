"""Attaching ledger totals to transaction rows and deriving profit.

A transaction row takes every cost-ledger row and every revenue-ledger row with
its ``txndetailsid``: m cost rows and n revenue rows give m x n pairs. Pairs are
grouped by the transaction columns the caller names and the four unrounded
totals (NULL kept apart from 0); profit is the group's sum of revenue minus
cost before VAT, so equal pairs multiply profit but not the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import CENTS
from .skew import NULL_SPREAD, SALT, row_salt, zero_salt

TOTALS = ["c_before", "c_after", "v_before", "v_after"]

# Internal width of a ledger total while summing: exact for 12 decimals and
# 18 integer digits, which keeps the difference and its sum within 38 digits.
WORK = "decimal(30,12)"


def ledger_totals(ledger: DataFrame, prefix: str, before: str, after: str) -> DataFrame:
    """(details id, before-VAT, after-VAT) of each ledger row whose details id is set."""
    return ledger.where(F.col("txndetailsid").isNotNull()).select(
        F.col("txndetailsid").alias(f"{prefix}_dk"),
        F.col(before).alias(f"{prefix}_before"),
        F.col(after).alias(f"{prefix}_after"),
    )


def attach_ledgers(rows: DataFrame, cost: DataFrame, revenue: DataFrame) -> DataFrame:
    """Left join both ledgers' totals on ``txndetailsid``.

    Rows are shuffled once by (details id, salt) and meet both ledgers in that
    partitioning. A NULL details id matches nothing; its rows carry a salt from
    a hash of the row so that they spread over many tasks instead of one.
    """
    salt = F.when(F.col("txndetailsid").isNull(), F.lit(1) + row_salt(rows.columns, NULL_SPREAD)).otherwise(F.lit(0))
    keyed = rows.withColumn(SALT, salt)
    # Ledgers that lie by details id already bring their salt.
    cost, revenue = (ledger if f"{p}_salt" in ledger.columns else ledger.withColumn(f"{p}_salt", zero_salt(f"{p}_dk"))
                     for p, ledger in (("c", cost), ("v", revenue)))
    joined = keyed.join(
        cost, (F.col("txndetailsid") == F.col("c_dk")) & (F.col(SALT) == F.col("c_salt")), "left"
    ).join(revenue, (F.col("txndetailsid") == F.col("v_dk")) & (F.col(SALT) == F.col("v_salt")), "left")
    return joined.drop("c_dk", "v_dk", "c_salt", "v_salt", SALT)


def profit_groups(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Group pairs by ``keys`` and the four raw totals; adds ``profit_sum`` (unrounded)."""
    diff = F.coalesce(F.col("v_before").cast(WORK), F.lit(0)) - F.coalesce(F.col("c_before").cast(WORK), F.lit(0))
    return pairs.groupBy(*keys, *TOTALS).agg(F.sum(diff).alias("profit_sum"))


def rounded_totals() -> list[Column]:
    """The four totals (NULL as 0) and profit, rounded to cents half away from zero."""
    def c(name: str) -> Column:
        return F.round(F.coalesce(F.col(name), F.lit(0)), 2).cast(CENTS)

    return [
        c("c_before").alias("total_cost_before_vat"),
        c("v_before").alias("total_revenue_before_vat"),
        c("c_after").alias("total_cost_after_vat"),
        c("v_after").alias("total_revenue_after_vat"),
        F.round(F.col("profit_sum"), 2).cast(CENTS).alias("total_profit"),
    ]


MEASURE_COLUMNS = [
    "txn_key",
    "amount",
    "total_cost_before_vat",
    "total_revenue_before_vat",
    "total_cost_after_vat",
    "total_revenue_after_vat",
    "total_profit",
]


def transaction_measures(txns: DataFrame, cost_ledger: DataFrame, revenue_ledger: DataFrame) -> DataFrame:
    """Every transaction row with both ledgers attached, as rounded totals and profit per group."""
    rows = txns.select("id", "amount", "txndetailsid")
    pairs = attach_ledgers(
        rows,
        ledger_totals(cost_ledger, "c", "total_cost_before_vat", "total_cost_after_vat"),
        ledger_totals(revenue_ledger, "v", "total_revenue_before_vat", "total_revenue_after_vat"),
    )
    grouped = profit_groups(pairs, ["id", "amount"])
    return grouped.select(F.col("id").alias("txn_key"), "amount", *rounded_totals())
