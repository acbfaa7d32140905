"""Unit costs from the ledger and the manual overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import costs
from marginmill.queries.inputs import Inputs


def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's unit cost and the waterfall tier it came from."""
    ledger_costs = costs.cost_waterfall(Inputs(spark, data_dir).inventory_ledger)
    return ledger_costs.select(
        "currency", "source_row", "item_code", "unit_cost", "cost_source"
    )


def cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unit cost per item and currency from the ledger, falling back to manual overrides."""
    return Inputs(spark, data_dir).costs


def cost_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first few resolved costs, ordered by currency and item code."""
    return costs.cost_preview(Inputs(spark, data_dir).costs, size)


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each item's ledger cost was unchanged."""
    return costs.cost_history(
        costs.resolve_monthly_costs(Inputs(spark, data_dir).ledger_snapshots)
    )
