"""Data quality checks on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import quality
from marginmill.plans.validation import validate_deliveries
from marginmill.schemas import COST_OVERRIDES, DELIVERIES
from marginmill.sources.tables import Tables
from marginmill.storage.scratch import new_scratch_path


def delivery_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine undated deliveries, flag rule violations in the remaining rows and count the failures per rule."""
    raw_deliveries = spark.read.parquet(Tables(spark, data_dir).path(DELIVERIES))
    return validate_deliveries(
        raw_deliveries, output or new_scratch_path(spark, "validation")
    )


def duplicate_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery lines that were exported more than once, with the overcounted IDR sales."""
    return quality.duplicate_delivery_lines(Tables(spark, data_dir).posted_deliveries)


def item_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that merge several codes in the item summary, and codes split across descriptions."""
    return quality.item_label_conflicts(Tables(spark, data_dir).deliveries)


def line_fx_outliers(
    spark: SparkSession, data_dir: str, allowed_deviation: float = 0.1
) -> DataFrame:
    """Find delivery lines whose exchange rate differs from the monthly rate by more than ``allowed_deviation``."""
    return quality.line_fx_outliers(
        Tables(spark, data_dir).deliveries, allowed_deviation
    )


def ledger_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with more than one ledger row and flag whether those rows conflict."""
    return quality.ledger_duplicate_codes(Tables(spark, data_dir).inventory_ledger)


def ledger_rollforward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose opening stock differs from the closing stock of the previous snapshot."""
    return quality.ledger_rollforward_breaks(Tables(spark, data_dir).ledger_snapshots)


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manual cost override as used, unusable, superseded or made obsolete by the ledger."""
    tables = Tables(spark, data_dir)
    overrides = (
        COST_OVERRIDES.empty(spark)
        if tables.cost_overrides is None
        else tables.cost_overrides
    )
    return quality.override_audit(tables.inventory_ledger, overrides)
