"""Detect price and cost anomalies that the fixed margin outlier threshold misses.

Lines are compared by *level*, the signed logarithm of the cost-to-sales ratio. On this scale, a multiplicative cost
error shifts all of an item's lines by the same amount without changing their spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.operators.lines import has_margin_rate, margin_above
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage, workspace

# Minimum absolute robust z-score at which a line is flagged.
ANOMALY_THRESHOLD = 6.0

# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_DEVIATION = 1.4826
# Floor on the standard deviation, so a 1% difference never scores above 1, even when prices are uniform.
_MIN_DEVIATION = 0.01
# Below this cost-to-sales ratio the log transform becomes linear, so it is defined for zero and negative costs.
_LINEAR_SCALE_THRESHOLD = 0.001
_BINS_PER_UNIT = 1000

_LINE_COLUMNS = (
    "report_month",
    "delivery_no",
    "line_no",
    "buyer",
    "item_code",
    "qty",
    "sales",
    "unit_cost",
    "margin_rate",
)


def anomaly_scores(lines: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute robust z-scores for line margins in a single currency.

    A line's ``expected_rate`` is based on its item's median plus month and buyer effects, fitted sequentially as
    median residuals. ``price_score`` measures the line's deviation from that baseline. An incorrect cost shifts all
    of an item's lines equally and is absorbed by the median, so ``cost_score`` compares the item with its peer group
    (same brand and product). Both scores are positive when the margin is too high. ``anomaly_score`` is the larger
    absolute score, and ``suspect`` identifies it as price or cost when it is at least ``threshold``. Lines without a
    margin rate are excluded.

    Each median is shrunk towards a prior from the wider group, which dominates small groups and has little effect on
    large ones. An item's peer prior has the weight of one line: two lines that agree override it, and if two lines
    disagree the one closer to the prior is favoured.
    """
    valid_lines = stage(
        lines.filter(has_margin_rate())
        .withColumn("above_half", margin_above())
        .selectExpr(
            *_LINE_COLUMNS,
            "xxhash64(brand, isnull(brand), type3) AS peers",
            "above_half",
        )
    ).withColumn(
        "level", F.expr(f"asinh((margin_rate - 1) / {_LINEAR_SCALE_THRESHOLD})")
    )

    residuals = lookup_join(
        valid_lines, _compute_item_baselines(valid_lines), ["item_code"]
    ).withColumn("residual", F.expr("level - usual_level"))
    for factor in ("report_month", "buyer"):
        effects = stage(
            _histogram_medians(
                _build_histogram(residuals, "residual", factor),
                factor,
                prior="0",
                prior_count=2,
            )
        )
        residuals = lookup_join(residuals, effects, [factor], profile=valid_lines)
        residuals = residuals.withColumn(
            "residual", F.expr("residual - coalesce(median, 0)")
        ).drop("median")
    return residuals.withColumn(
        "price_score", F.col("residual") / _robust_stddev(residuals, "residual")
    ).selectExpr(
        *_LINE_COLUMNS,
        f"1 + sinh(level - residual) * {_LINEAR_SCALE_THRESHOLD} AS expected_rate",
        "price_score",
        "cost_score",
        "greatest(abs(price_score), abs(cost_score)) AS anomaly_score",
        f"if(anomaly_score < {threshold}, null, if(abs(cost_score) > abs(price_score), 'cost', 'price')) AS suspect",
        "above_half",
    )


def _compute_item_baselines(lines: DataFrame) -> DataFrame:
    """Return each item's baseline (``usual_level``) and ``cost_score``."""
    with workspace(lines.sparkSession) as persist_result:
        bins = stage(_build_histogram(lines, "level", "item_code", "peers"))
        peer_counts = bins.groupBy("item_code", "peers").agg(
            F.sum("count").alias("count")
        )
        modal_peers = peer_counts.groupBy("item_code").agg(
            F.expr("max(struct(count, peers)).peers AS peers")
        )
        items = stage(
            modal_peers.join(_histogram_medians(bins, "item_code"), "item_code")
        )
        global_median = _overall_median(items, "median")
        peer_medians = _histogram_medians(
            _build_histogram(items, "median", "peers"),
            "peers",
            prior=f"{global_median}D",
            prior_count=2,
        )
        peer_levels = lookup_join(
            items.drop("median"), peer_medians, ["peers"]
        ).selectExpr("item_code", "median AS peer_level")
        baselines = stage(
            _histogram_medians(
                bins.join(peer_levels, "item_code"),
                "item_code",
                "peer_level",
                prior="peer_level",
                prior_count=1,
            ).selectExpr(
                "item_code", "median AS usual_level", "median - peer_level AS offset"
            )
        )
        cost_score = F.col("offset") / _robust_stddev(baselines, "offset")
        return persist_result(
            baselines.select("item_code", "usual_level", cost_score.alias("cost_score"))
        )


def _build_histogram(df: DataFrame, value_expr: str, *group_cols: str) -> DataFrame:
    """Count rows per group and bin, rounding ``value_expr`` to the nearest 0.001.

    Values are on a log scale, so even large groups have few bins. Unlike a quantile sketch, the result is independent
    of partitioning.
    """
    return df.groupBy(
        *group_cols,
        F.expr(f"rint({value_expr} * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT} AS bin"),
    ).count()


def _histogram_medians(
    bins: DataFrame, *group_cols: str, prior: str = "0", prior_count: int = 0
) -> DataFrame:
    """Compute each group's ``median`` from its histogram, adding ``prior_count`` pseudo-observations at ``prior``."""
    if prior_count:
        priors = (
            bins.select(*group_cols)
            .distinct()
            .selectExpr("*", f"double({prior}) AS bin", f"{prior_count}L AS count")
        )
        bins = bins.select(priors.columns).union(priors)
    return bins.groupBy(*group_cols).agg(
        F.expr("percentile(bin, 0.5, count) AS median")
    )


def _overall_median(df: DataFrame, value_expr: str) -> float:
    return _histogram_medians(_build_histogram(df, value_expr)).first().median or 0.0


def _robust_stddev(df: DataFrame, residual_col: str) -> float:
    """Estimate the standard deviation of the residuals from their MAD around zero."""
    return max(
        _MAD_TO_DEVIATION * _overall_median(df, f"abs({residual_col})"), _MIN_DEVIATION
    )
