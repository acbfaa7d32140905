"""Audit of sales with no matching cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from marginmill.periods import Period
from marginmill.plans.report import write_uncovered
from marginmill.queries.inputs import Inputs
from marginmill.storage.scratch import new_scratch_path


def uncovered_audit(
    spark: SparkSession,
    data_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the lists of sales without an IDR cost and return their monthly summary."""
    inputs = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "uncovered")
    return write_uncovered(
        inputs.deliveries, inputs.costs, output, Period.months(first_month, last_month)
    ).summary
