"""Estimate unit costs from selling prices for items with no unit cost in the ledger."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.numbers import ratio
from marginmill.models.tokens import build_token_encoder
from marginmill.operators.costs import NO_COST, UNIT
from marginmill.operators.lines import sales_lines, with_report_labels
from marginmill.schemas import BASE_CURRENCY, currency_column_name
from marginmill.storage.scratch import checkpoint

_LABEL_COLUMNS = ("brand", "type3", "type2")
# Shrink each label's markup towards the overall mean, as if this many average items also had the label.
_PRIOR_ITEMS = 1.0
# Clip training markups to these quantiles, since the ledger also contains incorrect costs.
_CLIP_QUANTILES = (0.01, 0.99)


def estimate_missing_costs(
    deliveries: DataFrame, costs: DataFrame, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return an ``estimated_cost`` and any known cost for each sold item without a ledger unit cost.

    Prices are set as a markup on cost that depends on brand and product. A ridge regression learns the log
    markup from items that have a unit cost. If there are none, the estimates are null.
    """
    known_costs = costs.filter(F.col("currency") == currency).selectExpr(
        "item_code", "cost_source", "unit_cost AS known_cost"
    )
    prices = _selling_prices(deliveries, currency)
    items = checkpoint(
        prices.join(known_costs, "item_code", "left").fillna({"cost_source": NO_COST})
    )
    training = items.filter(f"cost_source = '{UNIT}'").withColumn(
        "markup", F.expr("log_price - ln(known_cost)")
    )
    target_items = items.filter(f"cost_source != '{UNIT}'")

    # Flooring to whole percentages leaves at most a few thousand distinct markups, so exact percentiles are cheap.
    count, stddev, bounds = training.agg(
        F.count("*"),
        F.stddev_pop("markup"),
        F.percentile(F.expr("floor(markup * 100)"), list(_CLIP_QUANTILES)),
    ).first()
    if count:
        # Spark divides the penalty by the target's standard deviation and multiplies it by the row count.
        l2_penalty = _PRIOR_ITEMS * stddev / count
        ridge = LinearRegression(
            labelCol="markup",
            solver="l-bfgs",
            standardization=False,
            regParam=l2_penalty,
        )
        encoder = build_token_encoder("labels", "features")
        clipped = F.least(
            F.greatest("markup", F.lit(bounds[0] / 100)), F.lit((bounds[1] + 1) / 100)
        )
        target_items = (
            Pipeline(stages=[encoder, ridge])
            .fit(training.withColumn("markup", clipped))
            .transform(target_items)
        )
    else:
        target_items = target_items.withColumn("prediction", F.lit(None).cast("double"))
    return target_items.selectExpr(
        "item_code",
        "cost_source",
        "known_cost",
        "average_price",
        "exp(log_price - prediction) AS estimated_cost",
    )


def _selling_prices(deliveries: DataFrame, currency: str) -> DataFrame:
    """Return each item's most frequent labels, average price and mean log price (less sensitive to price typos)."""
    lines = with_report_labels(sales_lines(deliveries)).withColumnRenamed(
        currency_column_name("amount", currency), "sales"
    )
    label_totals = (
        lines.filter("item_code IS NOT NULL AND qty > 0 AND sales > 0")
        .groupBy("item_code", *_LABEL_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales").alias("sales"),
            F.sum("qty").alias("qty"),
            F.expr("sum(ln(sales) - ln(qty)) AS log_prices"),
        )
    )
    tokens = ", ".join(
        f"concat_ws('=', '{label}', {label})" for label in _LABEL_COLUMNS
    )
    return label_totals.groupBy("item_code").agg(
        F.expr(f"max(struct(line_count, array({tokens}) AS labels)).labels AS labels"),
        ratio(F.sum("sales"), F.sum("qty")).alias("average_price"),
        F.expr("sum(log_prices) / sum(line_count) AS log_price"),
    )
