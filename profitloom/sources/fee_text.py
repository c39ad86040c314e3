"""Fee values delivered as text.

Upstream loaders store some fee, discount and VAT columns as strings (the
``*_aibyte_transform`` columns). A value is a valid decimal when it is NULL or,
after removing leading and trailing spaces, an optional sign, one or more
digits and optionally a point followed by one or more digits. Pricing reads
such text as a decimal and fails the job on anything else, rather than turning
a bad fee into 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY

# "\z" is the very end: "$" would let a final newline pass.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Text-typed fee columns per table.
TEXT_FEE_COLUMNS: dict[str, list[str]] = {
    "bank_transfers": ["axisfees_aibyte_transform"],
    "disbursement_lines": [
        "fees_aibyte_transform",
        "transactionfeesdiscount_aibyte_transform",
        "employeefeesvat_aibyte_transform",
        "transactionfeesvat_aibyte_transform",
    ],
}


def is_decimal_text(c: Column) -> Column:
    """True for NULL or valid decimal text, false otherwise (never NULL)."""
    return c.isNull() | F.coalesce(F.trim(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal_text(c: Column, typ: str = MONEY, name: str = "fee") -> Column:
    """Trimmed text as a decimal; NULL stays NULL; any other text raises an error."""
    trimmed = F.trim(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(typ))
        .when(trimmed.rlike(DECIMAL_TEXT), trimmed.cast(typ))
        .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a decimal number: '"), c, F.lit("'"))).cast(typ))
    )


def invalid_fee_values(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """One row per invalid text value: table_name, row_id, column_name, raw_value."""
    cols = TEXT_FEE_COLUMNS[table_name]
    # Unpivot the text columns in one pass over the table (no shuffle).
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
    )
    return (
        df.select(F.col(id_col).alias("row_id"), pairs.alias("p"))
        .select("row_id", "p.column_name", "p.raw_value")
        .where(~is_decimal_text(F.col("raw_value")))
        .select(F.lit(table_name).alias("table_name"), "row_id", "column_name", "raw_value")
    )


def split_fee_rows(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into (clean rows with decimal(24,6) fee columns, quarantined rows as stored)."""
    cols = TEXT_FEE_COLUMNS[table_name]
    valid = F.lit(True)
    for c in cols:
        valid = valid & is_decimal_text(F.col(c))
    flagged = df.withColumn("_valid", valid)
    clean = flagged.where("_valid").drop("_valid")
    clean = clean.withColumns({c: F.trim(F.col(c)).cast(MONEY) for c in cols})
    quarantine = flagged.where(~F.col("_valid")).drop("_valid")
    return clean, quarantine
