"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.queries.inputs import Inputs
from marginmill.schemas import (
    AP_INVOICES,
    COST_OVERRIDES,
    DELIVERIES,
    DELIVERY_WORKBOOKS,
    LEDGER_SNAPSHOTS,
)
from marginmill.storage.scratch import new_scratch_path
from marginmill.streaming.costs import InvoiceCostStream, SnapshotMarginStream
from marginmill.streaming.landing import WorkbookLanding
from marginmill.streaming.margins import (
    BrandMarginStream,
    MarginAlertStream,
    UncoveredWatchlist,
)
from marginmill.streaming.repairs import RepairWatchlist
from marginmill.streaming.runner import run_available_now


def stream_workbook_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each incoming delivery workbook once and return per-file totals."""
    job = WorkbookLanding(spark, output or new_scratch_path(spark, "workbook-landing"))
    run_available_now(job.writer(Inputs(spark, data_dir).stream(DELIVERY_WORKBOOKS)))
    return job.file_totals()


def stream_monthly_margin(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return month-to-date margin and coverage per brand for the delivery lines received so far."""
    inputs = Inputs(spark, data_dir)
    job = BrandMarginStream(spark, output or new_scratch_path(spark, "brand-margins"))
    run_available_now(job.writer(inputs.stream(DELIVERIES), inputs.costs))
    return job.read()


def stream_uncovered_watchlist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the item codes sold so far without an IDR cost."""
    inputs = Inputs(spark, data_dir)
    job = UncoveredWatchlist(
        spark, output or new_scratch_path(spark, "uncovered-watchlist")
    )
    run_available_now(job.writer(inputs.stream(DELIVERIES), inputs.costs))
    return job.read()


def stream_watchlist_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return items sold with no IDR cost in that month's ledger, and the later ledger or override that supplied one."""
    inputs = Inputs(spark, data_dir)
    job = RepairWatchlist(spark, output or new_scratch_path(spark, "repair-watchlist"))
    overrides = None if inputs.cost_overrides is None else inputs.stream(COST_OVERRIDES)
    run_available_now(
        job.writer(
            inputs.stream(DELIVERIES), inputs.stream(LEDGER_SNAPSHOTS), overrides
        )
    )
    return job.read()


def stream_margin_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one alert per delivery line whose IDR margin is negative or exceeds 50% of sales."""
    inputs = Inputs(spark, data_dir)
    job = MarginAlertStream(spark, output or new_scratch_path(spark, "margin-alerts"))
    run_available_now(job.writer(inputs.stream(DELIVERIES), inputs.costs))
    return job.read()


def stream_invoice_costs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each item's latest and weighted purchase price from the invoice lines received so far."""
    job = InvoiceCostStream(spark, output or new_scratch_path(spark, "invoice-costs"))
    run_available_now(job.writer(Inputs(spark, data_dir).stream(AP_INVOICES)))
    return job.read()


def stream_snapshot_costing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return margin per month and item using that month's ledger snapshot, restated when the snapshot arrives."""
    inputs = Inputs(spark, data_dir)
    job = SnapshotMarginStream(
        spark, output or new_scratch_path(spark, "snapshot-margins")
    )
    run_available_now(
        job.writer(
            inputs.stream(DELIVERIES),
            inputs.stream(LEDGER_SNAPSHOTS),
            inputs.cost_overrides,
        )
    )
    return job.read()
