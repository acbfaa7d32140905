"""Incrementally loaded tables, with the input split into batches by posting time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators.lines import posted_before
from marginmill.plans.incremental import CustomerSums, LastKnownCosts, LatestDeliveries
from marginmill.queries.inputs import Inputs
from marginmill.storage.scratch import new_scratch_path, stage


def delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    export_days: Sequence[date] = (date(2026, 6, 1), date(2026, 7, 1)),
    output: str | None = None,
) -> DataFrame:
    """Upsert successive delivery exports and return the latest version of each line."""
    table = LatestDeliveries(
        spark, output or new_scratch_path(spark, "latest-deliveries")
    )
    pending_lines = Inputs(spark, data_dir).posted_deliveries
    for day in export_days:
        table.merge(pending_lines.filter(posted_before(day)))
        pending_lines = pending_lines.filter(~posted_before(day))
    table.merge(pending_lines)
    line_columns = [
        "delivery_no",
        "line_no",
        "posted_ts",
        "first_posted_ts",
        "delivery_ts",
        "buyer",
        "item_code",
    ]
    return table.read().select(*line_columns, "qty", "amount_idr", "amount_usd")


def cost_table_upsert(
    spark: SparkSession,
    data_dir: str,
    first_merged_month: date = date(2026, 5, 1),
    output: str | None = None,
) -> DataFrame:
    """Load the overrides and earlier snapshots, upsert each later snapshot, and return the last known costs."""
    inputs = Inputs(spark, data_dir)
    table = LastKnownCosts(spark, output or new_scratch_path(spark, "last-known-costs"))
    snapshots = inputs.ledger_snapshots
    month = F.col("snapshot_month")
    table.merge(snapshots.filter(month < first_merged_month), inputs.cost_overrides)
    for (batch_month,) in sorted(
        snapshots.filter(month >= first_merged_month).select(month).distinct().collect()
    ):
        table.merge(snapshots.filter(month == batch_month))
    return table.read()


def late_line_refresh(
    spark: SparkSession,
    data_dir: str,
    published_on: date = date(2026, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Publish monthly customer totals, apply late-arriving lines, and return the restated totals."""
    inputs = Inputs(spark, data_dir)
    table = CustomerSums(spark, output or new_scratch_path(spark, "customer-sums"))
    costs = stage(inputs.costs)
    table.add(
        inputs.posted_deliveries.filter(posted_before(published_on)), costs, batch_no=1
    )
    table.add(
        inputs.posted_deliveries.filter(~posted_before(published_on)), costs, batch_no=2
    )
    return table.read()
