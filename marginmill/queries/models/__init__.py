"""Model-based cost estimation, classification, forecasting and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginmill.models.anomalies import anomaly_scores
from marginmill.models.cost_estimates import estimate_missing_costs
from marginmill.models.forecast import forecast_brands
from marginmill.models.incidental_lines import classify_incidental_lines
from marginmill.queries.inputs import Inputs
from marginmill.schemas import BASE_CURRENCY


def missing_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IDR unit costs from selling prices for items without a ledger unit cost."""
    inputs = Inputs(spark, data_dir)
    return estimate_missing_costs(inputs.deliveries, inputs.costs)


def incidental_line_classifier(
    spark: SparkSession, data_dir: str, labelled_before: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict the probability that each purchase invoice line is freight or duty rather than goods."""
    return classify_incidental_lines(
        Inputs(spark, data_dir).ap_invoices, labelled_before
    )


def brand_margin_forecast(
    spark: SparkSession, data_dir: str, target_month: date = date(2026, 6, 1)
) -> DataFrame:
    """Return forecast and actual IDR sales and margin per brand for the target month."""
    return forecast_brands(
        Inputs(spark, data_dir).pools("brand", currencies=[BASE_CURRENCY]), target_month
    )


def margin_anomaly_scores(
    spark: SparkSession, data_dir: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return each line's margin anomaly score for its item, buyer and month, and whether price or cost is suspect."""
    return anomaly_scores(Inputs(spark, data_dir).lines([currency]))
