"""Outliers, trends and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import analysis, outliers
from marginmill.operators.lines import OUTLIER_THRESHOLD, pooled_margins
from marginmill.queries.inputs import Inputs
from marginmill.storage.output import overwrite_table
from marginmill.storage.scratch import new_scratch_path


def margin_outlier_lines(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the lines whose margin rate exceeds ``threshold`` (50% by default)."""
    dimensions = [
        "report_month",
        "currency",
        "delivery_no",
        "line_no",
        "buyer",
        "item_code",
    ]
    measures = ["qty", "sales", "unit_cost", "cost_source", "margin", "margin_rate"]
    return outliers.outlier_lines(Inputs(spark, data_dir).lines(), threshold).select(
        *dimensions, *measures
    )


def margin_outlier_counts(
    spark: SparkSession, data_dir: str, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return each month's outlier count and its margin rate with and without outliers."""
    return outliers.outlier_counts(Inputs(spark, data_dir).lines(), threshold)


def margin_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the line margin rate per month and currency."""
    return outliers.margin_rate_quantiles(Inputs(spark, data_dir).lines())


def top_loss_makers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` buyer-item pairs with the largest losses in each month."""
    return outliers.top_loss_makers(Inputs(spark, data_dir).lines(), k)


def margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month, year-to-date and trailing-quarter margin per brand."""
    return analysis.margin_trend(Inputs(spark, data_dir).pools("brand"))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in margin by driver, costing each month with its own ledger."""
    inputs = Inputs(spark, data_dir)
    return analysis.margin_bridge(
        pooled_margins(inputs.deliveries, inputs.monthly_costs)
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers ranked by margin, with their cumulative share."""
    return analysis.customer_concentration(Inputs(spark, data_dir).lines())


def margin_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a margin cube over month, brand, product and buyer, and return the stored table."""
    partition_columns = ["currency", "rolled_up"]
    cube = analysis.margin_cube(Inputs(spark, data_dir).lines())
    # Use zstd: the cube has several rows per line, mostly wide decimals, which the default codec compresses poorly.
    return overwrite_table(
        cube,
        output or new_scratch_path(spark, "cube"),
        "margin_cube",
        partition_columns,
        compression="zstd",
    )


def approx_buyer_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of buyers, items and buyer-item pairs in each brand's sales."""
    return analysis.buyer_item_reach(Inputs(spark, data_dir).deliveries)
