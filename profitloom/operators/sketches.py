"""Approximate activity statistics over billable transactions.

Distinct wallets per day use HyperLogLog++ (``approx_count_distinct``) and
amount quantiles use Greenwald-Khanna summaries (``percentile_approx``); both
merge partial sketches map-side, so a busy day or type never gathers its rows
in one task. Heavy wallets are counted exactly with map-side partial counts:
the result is bounded (at most 100 wallets can hold 1% each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .filters import billable

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_active_wallets(txns: DataFrame) -> DataFrame:
    return (
        billable(txns)
        .groupBy(F.to_date("transaction_createdat_local").alias("activity_date"))
        .agg(F.approx_count_distinct("walletdetailsid", DISTINCT_RSD).alias("active_wallets"))
    )


def amount_quantiles(txns: DataFrame) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        billable(txns)
        .where(F.col("amount").isNotNull())
        .groupBy("txntype")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select("txntype", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n")
    )


def heavy_wallets(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Wallets carrying at least ``min_share`` of all billable rows, with their share."""
    rows = billable(txns).select("walletdetailsid")
    total = rows.count()
    if total == 0:
        return rows.select("walletdetailsid", F.lit(0.0).alias("share")).limit(0)
    threshold = min_share * total
    counts = rows.groupBy("walletdetailsid").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(threshold)).select(
        "walletdetailsid", (F.col("n") / F.lit(float(total))).alias("share")
    )
