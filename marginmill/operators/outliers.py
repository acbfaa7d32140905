"""Detect high-margin outliers, which indicate incorrect costs, and rank buyer-item pairs by loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.functions.months import month_label
from marginmill.functions.numbers import exact_sum, exact_sums, ratio
from marginmill.operators.lines import (
    OUTLIER_THRESHOLD,
    has_margin_rate,
    margin_above,
    margin_sums,
)
from marginmill.scale.sketches import rollup_sketches
from marginmill.schemas import AMOUNT_SUM_TYPE, MARGIN_TYPE, QUANTITY_SUM_TYPE

PERCENTILES = (1, 25, 50, 75, 99)
# A KLL sketch of this size has a standard error of 0.03% in rank, so a 0.2% error is seven standard deviations.
_SKETCH_SIZE = 4_096


def outlier_lines(lines: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return the lines whose margin / sales is strictly above the threshold."""
    return lines.filter(margin_above(threshold))


def outlier_counts(lines: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Summarize outliers per month and currency, including the margin rate with and without them."""
    subtotals = lines.groupBy(
        "report_month", "currency", margin_above(threshold).alias("is_outlier")
    ).agg(F.count_if(has_margin_rate()).alias("rated_lines"), *margin_sums())
    is_outlier = F.col("is_outlier")
    outlier_cols = {
        name: F.when(is_outlier, F.col(name))
        for name in ("rated_lines", "sales", "margin")
    }
    inlier_cols = {
        name: F.when(~is_outlier, F.col(name)) for name in ("margin", "costed_sales")
    }
    return subtotals.groupBy("report_month", "currency").agg(
        *exact_sums(rated_lines="bigint"),
        exact_sum(outlier_cols["rated_lines"], "bigint").alias("outlier_lines"),
        exact_sum(outlier_cols["sales"], AMOUNT_SUM_TYPE).alias("outlier_sales"),
        exact_sum(outlier_cols["margin"], MARGIN_TYPE).alias("outlier_margin"),
        ratio(exact_sum("margin", MARGIN_TYPE), F.sum("costed_sales")).alias(
            "margin_rate"
        ),
        ratio(
            exact_sum(inlier_cols["margin"], MARGIN_TYPE),
            F.sum(inlier_cols["costed_sales"]),
        ).alias("margin_rate_without"),
    )


def margin_rate_quantiles(lines: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the line margin rate per currency, for each month and over all months."""
    sketches = rollup_sketches(
        lines.filter(has_margin_rate()),
        "currency",
        "report_month",
        build=[
            F.count("*").alias("rated_lines"),
            F.kll_sketch_agg_double("margin_rate", _SKETCH_SIZE).alias("rates"),
        ],
        merge=[
            *exact_sums(rated_lines="bigint"),
            F.kll_merge_agg_double("rates", _SKETCH_SIZE).alias("rates"),
        ],
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("rates", F.lit(percentile / 100)).alias(
            f"p{percentile:02}"
        )
        for percentile in PERCENTILES
    )
    return sketches.select(
        "currency",
        month_label("report_month").alias("month_label"),
        "rated_lines",
        *quantiles,
    )


def top_loss_makers(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` buyer-item pairs with the largest loss in each month and currency.

    Spark applies the limit before the window's shuffle, so the final ranking reads only each task's top ``k`` rows.
    """
    rank_window = Window.partitionBy("report_month", "currency").orderBy(
        "margin", "buyer", "item_code"
    )
    return (
        lines.filter("buyer IS NOT NULL AND margin IS NOT NULL")
        .groupBy("report_month", "currency", "buyer", "item_code")
        .agg(
            F.count("*").alias("line_count"),
            *exact_sums(
                qty=QUANTITY_SUM_TYPE, sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE
            ),
        )
        .filter("margin < 0")
        .withColumn("row_pos", F.row_number().over(rank_window))
        .filter(F.col("row_pos") <= k)
        .selectExpr(
            "report_month",
            "currency",
            "bigint(row_pos)",
            "buyer",
            "item_code",
            "line_count",
            "qty",
            "sales",
            "margin",
        )
    )
