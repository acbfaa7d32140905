"""Distinguish incidental charges (freight and duty) from goods purchases booked under the same item code."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.models.tokens import build_token_encoder
from marginmill.operators.costs import with_trimmed_codes
from marginmill.operators.invoices import IS_PURCHASE
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import checkpoint, stage

# L2 regularisation strength, roughly in equivalent training lines. Limits overfitting to rare memo words.
_PRIOR_LINES = 0.5

# An incidental charge is a small fraction of the goods' price, often appears on the same invoice, and is a
# calculated amount rather than a round list price.
_FEATURE_EXPRS = {
    "against_item": "coalesce(log_price - usual_log_price, 0)",
    "far_below_item": "if(log_price - usual_log_price < -1, 1, 0)",
    "against_invoice": "coalesce(log_price - top_log_price, 0)",
    "far_below_invoice": "if(log_price - top_log_price < -1, 1, 0)",
    "has_cents": "if(unit_price % 1 != 0, 1, 0)",
    "in_hundreds": "if(unit_price % 100 = 0, 1, 0)",
}


def classify_incidental_lines(invoices: DataFrame, labelled_before: date) -> DataFrame:
    """Score each purchase line with the probability that it is an incidental charge.

    A logistic regression is trained only on the ``is_incidental`` labels of lines dated before ``labelled_before``.
    If the training set is empty or contains a single class, every line gets the same score.
    """
    label = F.when(
        F.col("invoice_date") < F.lit(labelled_before),
        F.col("is_incidental").cast("double"),
    )
    lines = _build_features(invoices.filter(IS_PURCHASE).withColumn("label", label))
    training = checkpoint(lines.filter("label IS NOT NULL"))
    count, positive_rate = training.agg(F.count("*"), F.avg("label")).first()
    if count and 0 < positive_rate < 1:
        stages = [
            build_token_encoder("words", "memo"),
            VectorAssembler(inputCols=[*_FEATURE_EXPRS, "memo"], outputCol="features"),
            LogisticRegression(
                regParam=_PRIOR_LINES / count,
                standardization=False,
                maxIter=50,
                tol=1e-4,
            ),
        ]
        scored = Pipeline(stages=stages).fit(training).transform(lines)
        score = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        scored, score = lines, F.lit(positive_rate or 0.0)
    return scored.withColumn("score", score).selectExpr(
        "line_id",
        "label IS NOT NULL AS in_training",
        "score",
        "score >= 0.5 AS predicted_incidental",
    )


def _build_features(purchases: DataFrame) -> DataFrame:
    # Cast the log price to decimal so item averages do not depend on summation order.
    lines = with_trimmed_codes(purchases).withColumn(
        "log_price", F.expr("cast(ln(unit_price) AS decimal(8,6))")
    )
    item_lines = lines.filter("item_code IS NOT NULL")
    by_item = stage(
        item_lines.groupBy("item_code").agg(F.avg("log_price").alias("usual_log_price"))
    )
    by_invoice = stage(
        item_lines.groupBy("invoice_no", "item_code")
        .agg(
            F.max("log_price").alias("top_log_price"),
            F.count("*").alias("lines_on_invoice"),
        )
        .filter("lines_on_invoice > 1")
    )
    enriched = lookup_join(
        lookup_join(lines, by_item, ["item_code"]),
        by_invoice,
        ["invoice_no", "item_code"],
        profile=lines,
    )
    words = F.regexp_extract_all(
        F.expr("lower(coalesce(memo, ''))"), F.lit(r"([\p{L}\p{N}]+)")
    )
    features = (
        F.expr(f"double({expr}) AS {name}") for name, expr in _FEATURE_EXPRS.items()
    )
    return enriched.select("line_id", "label", words.alias("words"), *features)
