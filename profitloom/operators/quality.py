"""Declared constraints of the fact, checked as jobs that return violations.

Parquet tables cannot enforce keys, so each declared constraint becomes a
query: not-NULL and unique on ``id``, a foreign key and a many-to-one
relationship for eleven key columns. The eleven key columns are unpivoted in
one pass over the fact, so every check reads the fact once and shuffles only
(column, key, count) triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import SourceTables
from .skew import having

# Fact column -> (parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("date_txn_modified_key", "calendar_days", "date_id"),
    ("date_txn_created_key", "calendar_days", "date_id"),
    ("date_txn_commit_key", "calendar_days", "date_id"),
    ("time_txn_modified_key", "day_times", "time_id"),
    ("time_txn_created_key", "day_times", "time_id"),
    ("time_txn_commit_key", "day_times", "time_id"),
    ("wallet_key", "wallet_versions", "id"),
    ("client_key", "client_accounts", "id"),
    ("employee_key", "staff_members", "id"),
    ("profile_key", "wallet_profiles", "id"),
    ("txn_key", "wallet_txns", "id"),
]


class ContractError(ValueError):
    """A DataFrame does not match the declared output contract."""


class ConstraintError(ValueError):
    """A fact breaks its declared constraints; ``violations`` counts them by kind."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(", ".join(f"{kind}: {n}" for kind, n in violations.items()))
        self.violations = violations


def conform(df: DataFrame, schema: list[tuple[str, str]], not_null: tuple[str, ...] = ("id",)) -> DataFrame:
    """Require exactly the declared columns and types; emit them in declared order.

    Fails naming every missing, extra or retyped column. Columns declared never
    NULL are checked while the rows stream through (an error on the first NULL).
    """
    declared = dict(schema)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, typ in schema:
        if name not in actual:
            problems.append(f"missing column {name} ({typ})")
        elif actual[name] != typ:
            problems.append(f"column {name} is {actual[name]}, expected {typ}")
    problems += [f"extra column {n} ({t})" for n, t in actual.items() if n not in declared]
    if problems:
        raise ContractError("; ".join(problems))
    cols = []
    for name, _ in schema:
        c = F.col(name)
        if name in not_null:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{name} is NULL"))).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)


def fact_key_usage(fact: DataFrame) -> DataFrame:
    """(column_name, key_value, fact_rows) for every non-NULL key value used in the fact."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value"))
                  for c, _, _ in FOREIGN_KEYS])
    )
    return (
        fact.select(pairs.alias("p"))
        .select("p.column_name", "p.key_value")
        .where(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )


def parent_key_counts(tables: SourceTables) -> DataFrame:
    """(column_name, key_value, parent_rows) for every parent key of the eleven relationships."""
    out = None
    for column, table, parent_col in FOREIGN_KEYS:
        part = (
            tables.raw(table)
            .select(F.col(parent_col).cast("string").alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("parent_rows"))
            .select(F.lit(column).alias("column_name"), "key_value", "parent_rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_keys(usage: DataFrame, parents: DataFrame) -> DataFrame:
    """Used key values with no parent row."""
    return usage.join(parents, ["column_name", "key_value"], "left_anti").select(
        "column_name", "key_value", "fact_rows"
    )


def cardinality_violations(usage: DataFrame, parents: DataFrame) -> DataFrame:
    """Used key values that match more than one parent row."""
    return parents.where(F.col("parent_rows") > 1).join(usage, ["column_name", "key_value"]).select(
        "column_name", "key_value", "parent_rows", "fact_rows"
    )


def _key_digests(rows: DataFrame, keys: dict[str, str], *others: str) -> DataFrame:
    """(column_name, key) for each key column and its value in ``rows``, as a digest; NULL values are left out."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.col(value).cast("string").alias("key_value"))
        for column, value in keys.items()]))
    return rows.select(*others, pairs.alias("k")).select(*others, "k.*").where(F.col("key_value").isNotNull()).select(
        *others, "column_name", F.unhex(F.md5("key_value")).alias("key"))


def used_keys(fact: DataFrame, tables: SourceTables) -> DataFrame:
    """(column_name, key, parents) for every value used in the fact's key columns: its digest and number of parent rows.

    Used values and parent keys are counted together in one shuffle, which holds
    digests instead of the keys.
    """
    both = _key_digests(fact, {c: c for c, _, _ in FOREIGN_KEYS}).select("*", F.lit(1).alias("used"), F.lit(0).alias("parent"))
    for column, table, parent_col in FOREIGN_KEYS:
        parents = _key_digests(tables.raw(table), {column: parent_col})
        both = both.unionByName(parents.select("*", F.lit(0).alias("used"), F.lit(1).alias("parent")))
    per_key = both.groupBy("column_name", "key").agg(F.max("used").alias("used"), F.sum("parent").alias("parents"))
    return per_key.where("used = 1").drop("used")


def key_violations(fact: DataFrame, tables: SourceTables) -> DataFrame:
    """Per key column the used values without a parent row (foreign_key) and with several (many_to_one)."""
    return used_keys(fact, tables).groupBy("column_name").agg(
        F.count_if(F.col("parents") == 0).alias("foreign_key"), F.count_if(F.col("parents") > 1).alias("many_to_one"))


def quality_report(fact: DataFrame, tables: SourceTables) -> DataFrame:
    """Violations per check and column: 2 id checks plus a foreign-key and a many-to-one check per key column."""
    ids = fact.groupBy(F.unhex(F.md5("id")).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    id_checks = ids.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(F.lit(0))).alias("not_null"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("unique"),
    )
    id_rows = id_checks.select(
        F.explode(F.array(
            F.struct(F.lit("not_null").alias("check_name"), F.lit("id").alias("column_name"),
                     F.coalesce(F.col("not_null"), F.lit(0)).cast("bigint").alias("violations")),
            F.struct(F.lit("unique").alias("check_name"), F.lit("id").alias("column_name"),
                     F.col("unique").cast("bigint").alias("violations")),
        )).alias("r")
    ).select("r.*")
    kinds = ("foreign_key", "many_to_one")
    found = key_violations(fact, tables).select("column_name", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("check_name"), F.col(kind).alias("n")) for kind in kinds])).alias("r")).select("column_name", "r.*")
    checks = fact.sparkSession.createDataFrame(
        [(kind, col) for kind in kinds for col, _, _ in FOREIGN_KEYS], "check_name string, column_name string")
    key_rows = checks.join(found, ["check_name", "column_name"], "left").select(
        "check_name", "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations")
    )
    return id_rows.unionByName(key_rows)


def violation_counts(fact: DataFrame, tables: SourceTables) -> dict[str, int]:
    """How often the fact breaks its constraints: ``not_null`` and ``unique`` ids, and ``foreign_key`` values."""
    report = quality_report(fact, tables).where(F.col("check_name") != "many_to_one")
    return {r.check_name: r.n for r in report.groupBy("check_name").agg(F.sum("violations").alias("n")).collect()}


def require_valid(fact: DataFrame, tables: SourceTables) -> None:
    """Raise ConstraintError if any id is NULL or repeated or any foreign key lacks its parent row."""
    counts = violation_counts(fact, tables)
    if any(counts.values()):
        raise ConstraintError(counts)


def audit(fact: DataFrame, tables: SourceTables) -> DataFrame:
    """The transactions whose stored fact rows break a constraint, and those without any row.

    One row per (check, column, transaction) with the number of its rows concerned.
    Repeated ids and orphan values are found first, by digests, so that only
    rows that may hold one of them are shuffled with their transactions.
    """
    def findings(rows: DataFrame, check: str, column: Column) -> DataFrame:
        return rows.select(F.lit(check).alias("check_name"), column.alias("column_name"), "txn_key")

    work_dir(tables.spark)
    ids = fact.where(F.col("id").isNotNull()).select(F.unhex(F.md5("id")).alias("_id"), "txn_key")
    repeated = ids.groupBy("_id").count().where("count > 1").select("_id").checkpoint()
    key = F.struct("column_name", "key").alias("_key")
    orphans = used_keys(fact, tables).where("parents = 0").select(key).checkpoint()
    held = _key_digests(fact, {c: c for c, _, _ in FOREIGN_KEYS}, "txn_key").select("txn_key", "column_name", key)
    broken = (
        findings(fact.where(F.col("id").isNull()), "not_null", F.lit("id"))
        .unionByName(findings(having(ids, "_id", repeated), "unique", F.lit("id")))
        .unionByName(findings(having(held, "_key", orphans), "foreign_key", F.col("column_name")))
        .groupBy("check_name", "column_name", "txn_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    loaded = fact.select(F.unhex(F.md5("txn_key")).alias("_loaded")).distinct()
    txns = tables.txns.select(F.col("id").alias("txn_key"))
    missing = txns.join(loaded, F.unhex(F.md5("txn_key")) == F.col("_loaded"), "left_anti").distinct()
    return broken.unionByName(findings(missing, "missing", F.lit("txn_key")).withColumn("row_count", F.lit(0).cast("bigint")))
