"""Line margins and summaries by brand, customer, product and item."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import lines as pricing
from marginmill.operators.costs import resolve_costs, with_trimmed_codes
from marginmill.operators.summaries import (
    BRAND,
    CUSTOMER,
    ITEM,
    PRODUCT,
    WHOLE_PERIOD,
    Summary,
    margin_summaries,
    summary_table,
    unranked_summary,
)
from marginmill.periods import Period
from marginmill.queries.inputs import Inputs
from marginmill.schemas import DELIVERIES


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated delivery line in both currencies, with its cost, margin and margin rate."""
    lines = Inputs(spark, data_dir).lines()
    delivery_columns = [
        column for column in DELIVERIES.columns if column in lines.columns
    ]
    measures = [
        "sales",
        "unit_cost",
        "cost_amount",
        "costed_sales",
        "margin",
        "margin_rate",
    ]
    return lines.select("report_month", "currency", *delivery_columns, *measures)


def margin_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and margin per brand, ranked by sales."""
    return _build_summary(spark, data_dir, BRAND)


def margin_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and margin per buyer, ranked by margin."""
    return _build_summary(spark, data_dir, CUSTOMER)


def margin_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantity, sales and margin per product and type, ranked by margin."""
    return _build_summary(spark, data_dir, PRODUCT)


def margin_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantity, sales and margin per item description, ranked by margin."""
    return _build_summary(spark, data_dir, ITEM)


def margin_for_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 15),
    last_day: date = date(2026, 2, 28),
) -> DataFrame:
    """Return all four summaries aggregated over a date range instead of by month."""
    inputs = Inputs(spark, data_dir)
    return margin_summaries(
        inputs.deliveries,
        inputs.costs,
        period=Period(first_day, last_day),
        scope=WHOLE_PERIOD,
    )


def margin_with_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary with item codes trimmed and missing buyers kept, so it reconciles to the source."""
    inputs = Inputs(spark, data_dir)
    costs = resolve_costs(
        with_trimmed_codes(inputs.inventory_ledger), inputs.cost_overrides
    )
    return unranked_summary(
        pricing.line_margins(with_trimmed_codes(inputs.deliveries), costs), "buyer"
    )


def _build_summary(spark: SparkSession, data_dir: str, summary: Summary) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return summary_table(
        margin_summaries(inputs.deliveries, inputs.costs, [summary]), summary
    )
