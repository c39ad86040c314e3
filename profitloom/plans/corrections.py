"""Bringing a stored fact up to date with changes that an incremental load never sees.

An incremental load prices transactions that arrived since the last one. When
the details behind earlier transactions change, or their source rows go, the
jobs here find the transactions that this affects, and replace only their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, new_run_id
from ..operators.filters import SEND_BANK_PAYMENT, SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT
from ..operators.load import stored
from ..operators.rules import COST_COLUMNS, REVENUE_COLUMNS, cost_ledger_rows, priced_rows, revenue_ledger_rows
from ..operators.skew import having, lacking
from ..operators.targets import PartitionedFolder, Target
from ..session import work_dir
from ..sources.tables import BANK_TRANSFERS, DISBURSEMENTS, TXN, SourceTables, read_raw
from .loads import RunTs, fact_difference, fact_rows

#: Where the later deliveries of each detail table are stored.
LATE_TABLES = {BANK_TRANSFERS: "late_bank_transfers", DISBURSEMENTS: "late_disbursement_lines"}


# ------------------------------------------------------------------ late details


def merged(rows: DataFrame, late: DataFrame) -> DataFrame:
    """A table with later rows added, each in place of the row with its id if there is one."""
    ids = late.select(F.col("id").alias("_late")).distinct()
    return rows.join(ids, F.col("id") == F.col("_late"), "left_anti").unionByName(late.select(*rows.columns))


def late_rows(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The later deliveries of bank items and disbursement lines, by the table that they belong to."""
    return {name: read_raw(spark, source_dir, stored) for name, stored in LATE_TABLES.items()}


def with_late_rows(tables: SourceTables, late: dict[str, DataFrame]) -> SourceTables:
    for name, rows in late.items():
        tables = tables.with_table(name, merged(tables.raw(name), rows))
    return tables


def _touched_keys(tables: SourceTables, name: str, late: DataFrame, key: str) -> DataFrame:
    """Keys of the late rows, and of the rows that they replace."""
    ids = late.select(F.col("id").alias("_late")).distinct()
    old = tables.raw(name).join(ids, F.col("id") == F.col("_late"), "left_semi")
    return old.select(F.col(key).alias("_touched")).unionByName(late.select(F.col(key).alias("_touched"))).distinct()


def touched_details(tables: SourceTables, late: dict[str, DataFrame]) -> DataFrame:
    """Details ids of the transactions whose fees may change through late rows, as ``_details``."""
    txns = tables.txns.where(F.col("txndetailsid").isNotNull())
    banks = txns.where(F.col("txntype") == SEND_BANK_PAYMENT).join(
        _touched_keys(tables, BANK_TRANSFERS, late[BANK_TRANSFERS], "originaltransactionid"),
        F.col("txndetailsid") == F.col("_touched"), "left_semi")
    payouts = txns.where(F.col("txntype").isin(SEND_SME_DEPOSIT, SEND_SME_PAYROLL_DEPOSIT)).join(
        _touched_keys(tables, DISBURSEMENTS, late[DISBURSEMENTS], "wallettransactionreference"),
        F.col("transactionreference") == F.col("_touched"), "left_semi")
    return banks.unionByName(payouts).select(F.col("txndetailsid").alias("_details")).distinct()


def _compared(old: DataFrame, new: DataFrame, columns: list[str], total: str, name: str) -> DataFrame:
    """Per details id: whether its rows differ as multisets, and both sums of ``total``."""
    columns = ["txndetailsid", "id", "rule_id", *columns]
    rows = old.select(*columns, F.lit(1).alias("side")).unionByName(new.select(*columns, F.lit(-1).alias("side")))
    equal_rows = rows.groupBy(*columns).agg(
        F.sum("side").alias("more"),
        F.sum(F.when(F.col("side") == 1, F.col(total))).alias("old"),
        F.sum(F.when(F.col("side") == -1, F.col(total))).alias("new"),
    )
    return equal_rows.groupBy("txndetailsid").agg(
        F.max(F.col("more") != 0).alias(f"{name}_differs"),
        F.sum("old").alias(f"old_{name}"),
        F.sum("new").alias(f"new_{name}"),
    )


def ledger_changes(tables: SourceTables, late: dict[str, DataFrame], run_ts: RunTs = DEFAULT_RUN_TS) -> DataFrame:
    """Transactions whose cost or revenue ledger rows change when late rows join their tables.

    Both states are priced only for the details ids that a late row touches.
    Gives the before-VAT sums of both; equal sums with other rows count too.
    """
    details = touched_details(tables, late)
    history = having(tables.txns, "txndetailsid", details)
    states = [t.with_table(TXN, history) for t in (tables, with_late_rows(tables, late))]
    priced = [priced_rows(state, run_ts) for state in states]
    cost = _compared(*(cost_ledger_rows(s, run_ts, p) for s, p in zip(states, priced, strict=True)),
                     COST_COLUMNS, "total_cost_before_vat", "cost")
    revenue = _compared(*(revenue_ledger_rows(s, run_ts, p) for s, p in zip(states, priced, strict=True)),
                        REVENUE_COLUMNS, "total_revenue_before_vat", "revenue")
    both = cost.join(revenue, "txndetailsid", "full")
    changed = both.where(F.coalesce("cost_differs", F.lit(False)) | F.coalesce("revenue_differs", F.lit(False)))
    sums = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,12)").alias(c)
            for c in ("old_cost", "new_cost", "old_revenue", "new_revenue")]
    pairs = history.select(F.col("id").alias("txn_key"), "txndetailsid").distinct()
    return pairs.join(changed, "txndetailsid").select("txn_key", "txndetailsid", *sums)


def refresh_late_details(tables: SourceTables, late: dict[str, DataFrame], fact: Target, run_ts: RunTs = DEFAULT_RUN_TS,
                         loaded_at: RunTs | None = None) -> SourceTables:
    """Replace the fact rows of the transactions that late bank items or disbursement lines change.

    Returns the tables with the late rows in them, which the next load reads.
    Applied to those, the same late rows change nothing.
    """
    updated = with_late_rows(tables, late)
    replace_transactions(updated, fact, ledger_changes(tables, late, run_ts).select("txn_key"), run_ts, loaded_at)
    return updated


def replace_transactions(tables: SourceTables, fact: Target, keys: DataFrame, run_ts: RunTs = DEFAULT_RUN_TS,
                         loaded_at: RunTs | None = None, gone: DataFrame | None = None) -> None:
    """Rebuild the fact rows of the transactions in ``keys``, and drop those of the transactions in ``gone``."""
    work_dir(tables.spark)
    keys = keys.distinct().checkpoint()
    if keys.isEmpty() and (gone is None or gone.isEmpty()):
        return
    run_id = new_run_id()
    txns = having(tables.txns, "id", keys)
    fact.refresh(fact_rows(tables, run_ts, run_id, txns=txns, loaded_at=loaded_at), also=gone, run_id=run_id, by_day=True)


# ------------------------------------------------------------------ deleted transactions


def remove_deleted(tables: SourceTables, deleted: DataFrame, fact: Target, run_ts: RunTs = DEFAULT_RUN_TS,
                   loaded_at: RunTs | None = None) -> SourceTables:
    """Drop the transactions in ``deleted`` (a column ``id``) from the fact and correct those that shared their fees.

    Costs and revenues hang on details ids, so every remaining transaction with
    a details id of a deleted one is priced again without it. Returns the tables
    without the deleted rows; applied to those, the same deletions change nothing.
    """
    source, gone = tables.raw(TXN), deleted.select("id")
    removed = having(source.select("id", "txndetailsid"), "id", gone)
    # Most of the history stays where it is read; only rows that may be deleted ones are shuffled.
    kept, others = lacking(source, "id", gone)
    remaining = tables.with_table(TXN, kept if others is None else kept.unionByName(others))
    kept, others = lacking(source.select("id", "txndetailsid"), "id", gone)
    keys = having(kept if others is None else kept.unionByName(others), "txndetailsid", removed.select("txndetailsid"))
    removed_keys = removed.select(F.col("id").alias("txn_key")).distinct()
    replace_transactions(remaining, fact, keys.select(F.col("id").alias("txn_key")), run_ts, loaded_at, gone=removed_keys)
    return remaining


# ------------------------------------------------------------------ changed dimensions, periods


def refresh_dimensions(tables: SourceTables, fact: Target, run_ts: RunTs = DEFAULT_RUN_TS,
                       loaded_at: RunTs | None = None) -> None:
    """Replace the fact rows of all transactions that wallets, staff, clients or fees now resolve otherwise.

    A change of a dimension can concern any transaction, so the whole fact is
    computed once and compared with the stored one; only differing rows are written.
    """
    work_dir(tables.spark)
    run_id = new_run_id()
    with stored(fact_rows(tables, run_ts, run_id, loaded_at=loaded_at)) as rebuilt:
        keys = fact_difference(fact.read(), rebuilt).select("txn_key").checkpoint()
        if not keys.isEmpty():
            fact.refresh(having(rebuilt, "txn_key", keys), also=keys, run_id=run_id)


def rebuild_period(tables: SourceTables, fact: PartitionedFolder, first_day: int, last_day: int,
                   run_ts: RunTs = DEFAULT_RUN_TS) -> list[str]:
    """Rebuild the fact rows created from ``first_day`` to ``last_day`` (yyyymmdd, both included).

    Picks up rows that no incremental load took, and today's fees and keys. The
    day of each row decides, so a transaction with rows outside the period
    keeps those. Returns the partitions that were written.
    """
    if first_day > last_day:
        raise ValueError(f"the period begins on {first_day}, after its end on {last_day}")
    dates = tables.dates.where(F.col("date_id").between(first_day, last_day))
    begin, end = dates.agg(F.min("full_date"), F.max("full_date")).first()
    txns = tables.txns.where(F.to_date("transaction_createdat_local").between(F.lit(begin), F.lit(end)))
    run_id = new_run_id()
    rows = fact_rows(tables, run_ts, run_id, txns=txns)
    return fact.replace_range(rows, first_day, last_day, run_id, by_day=True)
