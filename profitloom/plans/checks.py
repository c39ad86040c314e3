"""Quality, schema and activity-sketch jobs, each taking (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..functions.identity import new_run_id
from ..operators import load as L
from ..operators import quality, sketches
from ..session import work_dir
from ..sources import fee_text
from ..sources.tables import SourceTables, source_schema_check as schema_report
from .fact import build_fact


def _fact_once(tables: SourceTables) -> DataFrame:
    """The full-build fact, checkpointed in the shared folder so multi-pass checks read it once."""
    work_dir(tables.spark)
    return build_fact(tables).checkpoint(eager=True)


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values of the fact with no parent row."""
    tables = SourceTables(spark, source_dir)
    fact = build_fact(tables)
    return quality.orphan_keys(quality.fact_key_usage(fact), quality.parent_key_counts(tables))


def fact_cardinality_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact key values matching more than one parent row."""
    tables = SourceTables(spark, source_dir)
    fact = build_fact(tables)
    return quality.cardinality_violations(quality.fact_key_usage(fact), quality.parent_key_counts(tables))


def fact_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of every declared constraint of the fact (24 checks)."""
    tables = SourceTables(spark, source_dir)
    return quality.quality_report(_fact_once(tables), tables)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence and stored type of every column the fact build reads."""
    return schema_report(spark, source_dir)


def fee_text_validation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate fee text: write clean rows (typed fees) and quarantined rows; return the invalid values."""
    out_dir = out_dir or os.path.join(work_dir(spark), "profitloom", f"fee_text-{new_run_id()}")
    tables = SourceTables(spark, source_dir)
    invalid = None
    for name in fee_text.TEXT_FEE_COLUMNS:
        raw = tables.raw(name)
        clean, held = fee_text.split_fee_rows(raw, name)
        L.publish(clean, os.path.join(out_dir, "clean", name))
        L.publish(held, os.path.join(out_dir, "quarantine", name))
        bad = fee_text.invalid_fee_values(raw, name)
        invalid = bad if invalid is None else invalid.unionByName(bad)
    return invalid


def approx_daily_active_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.daily_active_wallets(SourceTables(spark, source_dir).txns)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.amount_quantiles(SourceTables(spark, source_dir).txns)


def approx_heavy_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_wallets(SourceTables(spark, source_dir).txns)
