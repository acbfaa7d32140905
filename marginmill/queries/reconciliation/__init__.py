"""Reconciliation of the reported figures against the source data and alternative costing methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators import invoices, reconciliation
from marginmill.operators.summaries import margin_summaries
from marginmill.queries.inputs import Inputs
from marginmill.schemas import BASE_CURRENCY


def sales_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each summary total with the monthly source total, and report sales dropped for missing labels."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.sales_tie_out(
        inputs.deliveries, margin_summaries(inputs.deliveries, inputs.costs)
    )


def margin_by_cost_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month by cost tier: unit costs, fallback tiers, overrides or no cost."""
    return reconciliation.margin_by_cost_tier(Inputs(spark, data_dir).pools())


def baseline_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly IDR margin with a baseline that treats a missing unit cost as zero."""
    return reconciliation.baseline_reconciliation(
        Inputs(spark, data_dir).pools(currencies=[BASE_CURRENCY])
    )


def baseline_gap_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose margin is overstated when a missing unit cost is treated as zero."""
    return reconciliation.baseline_gap_by_item(
        Inputs(spark, data_dir).pools(currencies=[BASE_CURRENCY])
    )


def cost_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IDR margin, coverage and outliers under ledger, latest-invoice and weighted-invoice costing."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "ledger": inputs.costs.filter(F.col("currency") == BASE_CURRENCY),
        "latest_invoice": invoices.latest_invoice_cost(inputs.ap_invoices),
        "weighted_invoice": invoices.weighted_invoice_cost(inputs.ap_invoices),
    }
    return reconciliation.compare_cost_sources(inputs.deliveries, sources)


def ledger_vs_invoice_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's reported IDR cost with its two invoice-based costs."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.ledger_vs_invoice_cost(inputs.costs, inputs.ap_invoices)


def cost_currency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's IDR and USD costs to identify items costed in only one currency."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.cost_currency_gaps(inputs.deliveries, inputs.costs)


def current_ledger_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the margin of past months changes when they are costed with the current ledger."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.current_ledger_distortion(
        inputs.deliveries, inputs.costs, inputs.monthly_costs
    )
