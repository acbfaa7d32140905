"""Forecast monthly sales and margin per brand from historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.months import month_index
from marginmill.functions.numbers import exact_sum, exact_sums
from marginmill.schemas import AMOUNT_SUM_TYPE, MARGIN_TYPE
from marginmill.storage.scratch import checkpoint

_BACKTEST_MONTHS = 6
_WEIGHT_STEPS = 10
_BLEND_EXPR = f"(w_month * last_month + w_quarter * last_quarter + w_share * usual_share) / {_WEIGHT_STEPS}"


def forecast_brands(priced: DataFrame, target_month: date) -> DataFrame:
    """Return forecast and actual sales and margin for each brand sold before ``target_month``.

    ``priced`` must contain a single currency. Three base forecasts are blended: the brand's previous month, its
    trailing-quarter mean, and its trailing-year share applied to the trailing quarter of all brands. The first is
    the most responsive and the last is the least noisy. Weights are chosen per measure to minimise absolute error
    in a backtest over the preceding months.
    """
    age = month_index(F.lit(target_month)) - month_index("report_month")
    history = checkpoint(
        priced.groupBy("brand", age.alias("age")).agg(
            *exact_sums(sales=AMOUNT_SUM_TYPE, margin=MARGIN_TYPE)
        )
    )
    forecasts = checkpoint(_build_base_forecasts(history.filter("age > 0")))
    # Broadcast the weights, which have only one row per measure.
    blended = forecasts.filter("origin = 0").join(
        F.broadcast(_grid_search_weights(forecasts.filter("origin > 0"))), "measure"
    )
    return (
        blended.selectExpr("brand", "measure", f"{_BLEND_EXPR} AS forecast")
        .unionByName(history.filter("age = 0"), allowMissingColumns=True)
        .groupBy("brand")
        .agg(
            F.expr("max(if(measure = 'sales', forecast, null)) AS forecast_sales"),
            F.expr("max(if(measure = 'margin', forecast, null)) AS forecast_margin"),
            exact_sum("sales", AMOUNT_SUM_TYPE).alias("actual_sales"),
            exact_sum("margin", MARGIN_TYPE).alias("actual_margin"),
        )
        .filter("forecast_sales IS NOT NULL")
    )


def _build_base_forecasts(history: DataFrame) -> DataFrame:
    """Compute the three base forecasts and actuals per brand, measure and ``origin`` (months before the target)."""
    brands = (
        history.selectExpr("brand", "age", "double(sales)", "double(margin)")
        .unpivot(["brand", "age"], ["sales", "margin"], "measure", "value")
        .withColumn("origin", F.expr(f"explode(sequence(0, {_BACKTEST_MONTHS}))"))
        .groupBy("measure", "origin", "brand")
        .agg(
            F.expr("sum(if(age = origin, value, 0)) AS outcome"),
            F.expr("sum(if(age - origin = 1, value, 0)) AS last_month"),
            F.expr(
                "sum(if(age - origin BETWEEN 1 AND 3, value, 0)) / 3 AS last_quarter"
            ),
            F.expr("sum(if(age - origin BETWEEN 1 AND 12, value, 0)) AS last_year"),
        )
    )
    # Absolute values keep the scale stable when profits and losses nearly cancel. One row per measure and origin.
    scales = brands.groupBy("measure", "origin").agg(
        F.expr(
            "coalesce(try_divide(sum(abs(last_quarter)), sum(abs(last_year))), 0) AS scale"
        )
    )
    scaled = brands.join(F.broadcast(scales), ["measure", "origin"])
    return scaled.withColumn("usual_share", F.expr("last_year * scale"))


def _grid_search_weights(backtests: DataFrame) -> DataFrame:
    """Find the grid weights with the lowest total absolute error per measure, preferring the most uniform on ties."""
    weight_cols = ["w_month", "w_quarter", "w_share"]
    return (
        backtests.withColumn(
            "w_month", F.expr(f"explode(sequence(0, {_WEIGHT_STEPS}))")
        )
        .withColumn(
            "w_quarter", F.expr(f"explode(sequence(0, {_WEIGHT_STEPS} - w_month))")
        )
        .withColumn("w_share", F.expr(f"{_WEIGHT_STEPS} - w_month - w_quarter"))
        .groupBy("measure", *weight_cols)
        .agg(F.expr(f"sum(abs({_BLEND_EXPR} - outcome)) AS error"))
        .groupBy("measure")
        .agg(
            F.min(F.struct("error", F.greatest(*weight_cols), *weight_cols)).alias(
                "best"
            )
        )
        .select("measure", *(f"best.{name}" for name in weight_cols))
    )
