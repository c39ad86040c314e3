"""Typed access to the twelve raw tables the fact build reads.

Each table is read from ``<source_dir>/<name>.parquet``, or by its name in the
catalog (``catalog_tables``). Only the columns the fact build needs are declared; extra columns are tolerated. Declared columns
are cast to their declared types so that every downstream rule works on the
same types whatever the upstream writer chose (a cast to the same type is a
no-op in the optimized plan, so the Parquet scan keeps its pushed filters).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY, RATE

TXN = "wallet_txns"
WALLETS = "wallet_versions"
STAFF = "staff_members"
CLIENTS = "client_accounts"
PROFILES = "wallet_profiles"
DATES = "calendar_days"
TIMES = "day_times"
SCHEME_FEES = "scheme_fees"
PROCESSOR_PRICES = "processor_prices"
BANK_TRANSFERS = "bank_transfers"
BANK_PAYOUTS = "bank_payouts"
DISBURSEMENTS = "disbursement_lines"

# The 18 transaction columns, in source order, with their declared types.
TXN_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("txndetailsid", "string"),
    ("transactionreference", "string"),
    ("walletdetailsid", "string"),
    ("txntype", "string"),
    ("transactionstatus", "string"),
    ("transactiondomain", "string"),
    ("interchangeaction", "string"),
    ("clientdetails", "string"),
    ("amount", "double"),
    ("interchange_amount", MONEY),
    ("service_fees", MONEY),
    ("hasservicefees", "boolean"),
    ("isreversedflag", "boolean"),
    ("transaction_createdat_local", "timestamp_ntz"),
    ("transaction_modifiedat_local", "timestamp_ntz"),
    ("transaction_commitat_local", "timestamp_ntz"),
    ("loaddate", "timestamp_ntz"),
]

TXN_COLUMN_NAMES = [name for name, _ in TXN_COLUMNS]

# Columns each source must provide for the fact build, with the type they are read as.
# Fee columns held as text stay strings here; sources.fee_text parses them.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    TXN: TXN_COLUMNS,
    WALLETS: [
        ("id", "string"),
        ("walletid", "string"),
        ("walletnumber", "string"),
        ("profileid", "string"),
        ("partnerid", "string"),
        ("currentflag", "boolean"),
    ],
    STAFF: [
        ("id", "string"),
        ("employee_mobile", "string"),
        ("employee_createdat_local", "timestamp_ntz"),
        ("employee_deletedat_local", "timestamp_ntz"),
    ],
    CLIENTS: [("id", "string"), ("clientid", "string")],
    PROFILES: [("id", "string"), ("walletprofileid", "string"), ("partnerid", "string")],
    DATES: [("date_id", "int"), ("full_date", "date")],
    TIMES: [("time_id", "int"), ("full_time", "string")],
    SCHEME_FEES: [
        ("transactiontype", "string"),
        ("transactiondomain", "string"),
        ("amount", MONEY),
        ("vat", RATE),
    ],
    PROCESSOR_PRICES: [
        ("transactiontype", "string"),
        ("entity", "string"),
        ("protocol", "string"),
        ("price", MONEY),
        ("createdat", "timestamp_ntz"),
        ("endedat", "timestamp_ntz"),
    ],
    BANK_TRANSFERS: [
        ("originaltransactionid", "string"),
        ("bankpaymentid", "string"),
        ("corepayfees", MONEY),
        ("axisfees_aibyte_transform", "string"),
    ],
    BANK_PAYOUTS: [("bankpaymentid", "string"), ("discount", MONEY), ("vat", RATE)],
    DISBURSEMENTS: [
        ("wallettransactionreference", "string"),
        ("employeefees", MONEY),
        ("fees_aibyte_transform", "string"),
        ("employeefeesdiscount", MONEY),
        ("transactionfeesdiscount_aibyte_transform", "string"),
        ("employeefeesvat_aibyte_transform", "string"),
        ("transactionfeesvat_aibyte_transform", "string"),
    ],
}

SOURCE_NAMES = list(REQUIRED_COLUMNS)


class MissingColumnsError(ValueError):
    """Raised when a source lacks a column the fact build reads."""


def table_path(source_dir: str, name: str) -> str:
    """Location of one source table under ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored."""
    return spark.read.parquet(table_path(source_dir, name))


def missing_columns(df: DataFrame, name: str) -> list[str]:
    present = set(df.columns)
    return [col for col, _ in REQUIRED_COLUMNS[name] if col not in present]


def conform_source(df: DataFrame, name: str, keep_extra: bool = False) -> DataFrame:
    """Check a source's required columns and cast them to their declared types.

    Raises MissingColumnsError naming every absent column. With ``keep_extra``
    the other columns are kept after the declared ones.
    """
    missing = missing_columns(df, name)
    if missing:
        raise MissingColumnsError(f"{name} lacks required column(s): {', '.join(missing)}")
    declared = [F.col(col).cast(typ).alias(col) for col, typ in REQUIRED_COLUMNS[name]]
    if keep_extra:
        known = {col for col, _ in REQUIRED_COLUMNS[name]}
        declared += [F.col(c) for c in df.columns if c not in known]
    return df.select(*declared)


@dataclass
class SourceTables:
    """The twelve inputs of the fact build, read lazily and typed.

    ``overrides`` replaces a table by a DataFrame (for example the transactions
    visible at some load time); overrides are conformed like files are.
    """

    spark: SparkSession
    source_dir: str | None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def stored(self, name: str) -> DataFrame:
        """The table as it was given or stored."""
        given = self.overrides.get(name)
        return read_raw(self.spark, self.source_dir, name) if given is None else given

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform_source(self.stored(name), name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        """The table with all its stored columns (declared ones typed)."""
        return conform_source(self.stored(name), name, keep_extra=True)

    def with_table(self, name: str, df: DataFrame) -> "SourceTables":
        return SourceTables(self.spark, self.source_dir, {**self.overrides, name: df})

    @property
    def txns(self) -> DataFrame:
        return self.table(TXN)

    @property
    def wallets(self) -> DataFrame:
        return self.table(WALLETS)

    @property
    def staff(self) -> DataFrame:
        return self.table(STAFF)

    @property
    def clients(self) -> DataFrame:
        return self.table(CLIENTS)

    @property
    def profiles(self) -> DataFrame:
        return self.table(PROFILES)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATES)

    @property
    def times(self) -> DataFrame:
        return self.table(TIMES)

    @property
    def scheme_fees(self) -> DataFrame:
        return self.table(SCHEME_FEES)

    @property
    def processor_prices(self) -> DataFrame:
        return self.table(PROCESSOR_PRICES)

    @property
    def bank_transfers(self) -> DataFrame:
        return self.table(BANK_TRANSFERS)

    @property
    def bank_payouts(self) -> DataFrame:
        return self.table(BANK_PAYOUTS)

    @property
    def disbursements(self) -> DataFrame:
        return self.table(DISBURSEMENTS)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report every required (table, column): whether it is present and its stored type.

    Reads only Parquet footers. Use ``require_sources`` to stop a build instead.
    """
    rows = []
    for name, cols in REQUIRED_COLUMNS.items():
        stored = {f.name: f.dataType.simpleString() for f in read_raw(spark, source_dir, name).schema.fields}
        for col, _ in cols:
            rows.append((name, col, col in stored, stored.get(col)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, spark_type string"
    )


def catalog_tables(spark: SparkSession, databases: dict[str, str]) -> SourceTables:
    """The sources as tables of the catalog; ``databases`` says which database holds each of them.

    Fails if the catalog lacks a table or a table lacks a required column.
    """
    named = {name: spark.table(f"{databases[name]}.{name}") for name in SOURCE_NAMES}
    return checked(SourceTables(spark, None, named))


def require_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """Open the sources and stop with an error naming any absent required column."""
    return checked(SourceTables(spark, source_dir))


def checked(tables: SourceTables) -> SourceTables:
    """The same tables, or an error naming every absent required column."""
    problems = []
    for name in SOURCE_NAMES:
        missing = missing_columns(tables.stored(name), name)
        if missing:
            problems.append(f"{name}: {', '.join(missing)}")
    if problems:
        raise MissingColumnsError("missing required columns - " + "; ".join(problems))
    return tables
