"""Month-level metrics: cost coverage, report headlines and IDR/USD exchange rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginmill.operators import totals
from marginmill.queries.inputs import Inputs


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the costed share of each month's sales, and whether its reports must disclose it."""
    return totals.monthly_coverage(Inputs(spark, data_dir).monthly_totals())


def report_headlines(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 7, 1)
) -> DataFrame:
    """Return the name, title, period, sales and margin rate of every monthly report."""
    return totals.report_headlines(Inputs(spark, data_dir).monthly_totals(), run_date)


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IDR per USD rates implied by each month's sales and costs."""
    return totals.implied_fx_rates(Inputs(spark, data_dir).monthly_totals())


def fx_rate_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded exchange rates and any incomplete coverage shown at the top of each month's reports."""
    return totals.fx_rate_sheet(Inputs(spark, data_dir).monthly_totals())


def fx_margin_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the difference between each month's IDR and USD margin rates."""
    return totals.fx_margin_gap(Inputs(spark, data_dir).monthly_totals())
