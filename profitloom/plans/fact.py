"""The wallet-transaction profitability fact.

``build_fact`` turns transaction rows into fact rows: dimension keys by lookup,
cost and revenue by the two ledgers (always computed over the whole
transaction history), one row per group of equal (transaction id, amount,
keys, raw totals), a surrogate id and the run's load stamp. Every transaction
row counts, whatever its type or status.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.identity import DEFAULT_RUN_TS, load_stamp_literal, new_run_id, row_id
from ..functions.keys import client_ref
from ..operators import lookups
from ..operators.measures import TOTALS, attach_ledgers, profit_groups, rounded_totals
from ..operators.rules import cost_totals, priced_rows, revenue_totals
from ..operators.skew import having
from ..sources.tables import TXN, SourceTables

# The output contract, in order.
FACT_SCHEMA: list[tuple[str, str]] = [
    ("id", "string"),
    ("date_txn_modified_key", "int"),
    ("time_txn_modified_key", "int"),
    ("date_txn_created_key", "int"),
    ("time_txn_created_key", "int"),
    ("date_txn_commit_key", "int"),
    ("time_txn_commit_key", "int"),
    ("wallet_key", "string"),
    ("client_key", "string"),
    ("employee_key", "string"),
    ("profile_key", "string"),
    ("txn_key", "string"),
    ("is_employee", "boolean"),
    ("amount", "double"),
    ("total_cost_before_vat", "decimal(38,2)"),
    ("total_revenue_before_vat", "decimal(38,2)"),
    ("total_cost_after_vat", "decimal(38,2)"),
    ("total_revenue_after_vat", "decimal(38,2)"),
    ("total_profit", "decimal(38,2)"),
    ("loaddate", "timestamp_ntz"),
]
FACT_COLUMNS = [name for name, _ in FACT_SCHEMA]
FACT_DDL = ", ".join(f"{n} {t}" for n, t in FACT_SCHEMA)

KEY_COLUMNS = [
    "date_txn_modified_key",
    "time_txn_modified_key",
    "date_txn_created_key",
    "time_txn_created_key",
    "date_txn_commit_key",
    "time_txn_commit_key",
    "wallet_key",
    "client_key",
    "employee_key",
    "profile_key",
]


def resolve_keys(tables: SourceTables, txns: DataFrame) -> DataFrame:
    """Transaction rows (only the columns the fact needs) with their ten dimension keys."""
    rows = txns.select(
        "id",
        "amount",
        "txndetailsid",
        "walletdetailsid",
        client_ref(F.col("clientdetails")).alias("client_ref"),
        *lookups.ROLES.values(),
    )
    rows = lookups.resolve_wallet(rows, tables.wallets)
    rows = lookups.resolve_profile(rows, tables.profiles)
    rows = lookups.resolve_employee(rows, tables.staff)
    rows = lookups.resolve_client(rows, tables.clients)
    rows = lookups.resolve_dates(rows, tables.dates)
    rows = lookups.resolve_times(rows, tables.times)
    return rows


def fact_pairs(tables: SourceTables, run_ts: str | datetime = DEFAULT_RUN_TS,
               txns: DataFrame | None = None) -> DataFrame:
    """Keyed transaction rows paired with their cost and revenue ledger totals."""
    ledger_tables = tables
    if txns is None:
        txns = tables.txns
    else:
        # Only ledger rows of the batch's details ids can attach to its rows.
        ledger_tables = tables.with_table(TXN, having(tables.txns, "txndetailsid", txns.select("txndetailsid"), exact=False))
    priced = priced_rows(ledger_tables, run_ts)
    return attach_ledgers(resolve_keys(tables, txns), cost_totals(priced), revenue_totals(priced))


def build_fact(
    tables: SourceTables,
    run_ts: str | datetime = DEFAULT_RUN_TS,
    txns: DataFrame | None = None,
    run_id: str | None = None,
    loaded_at: str | datetime | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Fact rows for ``txns`` (default: every transaction row), in contract order.

    Ledgers always cover all transactions of ``tables``. ``run_ts`` is the run's
    UTC clock: it closes open processor-price periods and stamps ``loaddate``,
    unless ``loaded_at`` gives another UTC time for the stamp. With ``by_day``
    the rows come in ranges of creation days, as a table stored by day needs them.
    """
    run_id = run_id or new_run_id()
    group_keys = ["id", "amount", *KEY_COLUMNS]
    pairs = fact_pairs(tables, run_ts, txns)
    if by_day:
        # One shuffle for both the groups and the files; a day that fills more than one task is split by id.
        pairs = pairs.repartitionByRange("date_txn_created_key", "id")
    grouped = profit_groups(pairs, group_keys)
    return grouped.select(
        row_id(run_id, [F.col(c) for c in group_keys + TOTALS]).alias("id"),
        *KEY_COLUMNS[:6],
        *KEY_COLUMNS[6:],
        F.col("id").alias("txn_key"),
        (F.col("client_key").isNotNull() & F.col("employee_key").isNotNull()).alias("is_employee"),
        "amount",
        *rounded_totals(),
        load_stamp_literal(loaded_at or run_ts).alias("loaddate"),
    ).select(*[F.col(n).cast(t).alias(n) for n, t in FACT_SCHEMA])
