"""Jobs that write reports. Each returns its main output as a DataFrame."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.functions.months import month_label
from marginmill.operators.lines import posted_before
from marginmill.operators.summaries import BRAND, MONTHLY, margin_summaries
from marginmill.periods import Period
from marginmill.plans.close import close_months
from marginmill.plans.report import run_report, run_report_from_files, write_months
from marginmill.plans.routine import MonthlyBooks
from marginmill.plans.row_data import export_row_data
from marginmill.queries.inputs import Inputs
from marginmill.schemas import DELIVERY_WORKBOOKS, require_columns
from marginmill.storage.scratch import new_scratch_path, stage


def monthly_margin_report(
    spark: SparkSession,
    data_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the full report from the landed tables and return its four summaries."""
    inputs = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "report")
    source_tables = inputs.deliveries, inputs.inventory_ledger, inputs.cost_overrides
    report = run_report(*source_tables, output, first_month, last_month)
    return report.monthly.summaries.drop("run_no")


def workbook_margin_report(
    spark: SparkSession,
    data_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the full report from raw workbooks and CSV files, and return each month's key metrics."""
    inputs = Inputs(spark, data_dir)
    files = inputs.delivery_workbooks, inputs.ledger_workbooks, inputs.override_files
    report = run_report_from_files(
        *files, output or new_scratch_path(spark, "report"), first_month, last_month
    )
    monthly_report = report.monthly
    return (
        monthly_report.monthly_totals.select(
            *MONTHLY, "line_count", "sales", "costed_sales", "margin", "margin_rate"
        )
        .join(
            monthly_report.fx_rates.select("report_month", "sales_rate", "cost_rate"),
            "report_month",
        )
        .join(
            monthly_report.monthly_coverage.select(*MONTHLY, "headline_coverage"),
            list(MONTHLY),
        )
        .withColumn("month_label", month_label("report_month"))
        .join(
            report.uncovered.summary.select("month_label", "uncovered_lines"),
            "month_label",
            "left",
        )
        .drop("month_label")
    )


def workbook_row_data(
    spark: SparkSession,
    data_dir: str,
    first_month: str | None = None,
    last_month: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export every workbook line to CSV with all its columns, cost and margin, and return the exported rows."""
    inputs = Inputs(spark, data_dir)
    files = inputs.delivery_workbooks, inputs.ledger_workbooks, inputs.override_files
    return export_row_data(
        *files, output or new_scratch_path(spark, "row-data"), first_month, last_month
    )


def month_rerun(
    spark: SparkSession,
    data_dir: str,
    first_run_on: date = date(2026, 7, 1),
    month: str = "2026-06",
    output: str | None = None,
) -> DataFrame:
    """Report all months, reprocess ``month`` with its late-arriving lines, and return the brand summary.

    The first run includes only lines posted before ``first_run_on``.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_scratch_path(spark, "rerun")
    costs = stage(inputs.costs)
    write_months(
        inputs.posted_deliveries.filter(posted_before(first_run_on)),
        costs,
        output,
        run_no=1,
    )
    monthly_report = write_months(
        inputs.deliveries, costs, output, Period.months(month, month), run_no=2
    )
    return monthly_report.summaries.filter(
        F.col("summary_name") == BRAND.name
    ).selectExpr(
        *MONTHLY,
        "is_total",
        "label1 AS brand",
        "sales",
        "costed_sales",
        "margin",
        "margin_rate",
        "run_no",
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    first_run_through: str = "2025-12",
    output: str | None = None,
) -> DataFrame:
    """Close months through ``first_run_through``, resume for the rest, and return the register of closed months."""
    inputs = Inputs(spark, data_dir)
    source_tables = inputs.deliveries, inputs.ledger_snapshots, inputs.cost_overrides
    output = output or new_scratch_path(spark, "close")
    close_months(*source_tables, output, last_month=first_run_through, run_no=1)
    return close_months(*source_tables, output, run_no=2)


def workbook_month_close(
    spark: SparkSession,
    data_dir: str,
    month: str = "2026-06",
    output: str | None = None,
) -> DataFrame:
    """Backfill earlier months, close ``month`` from its raw exports, and return monthly totals and late lines."""
    inputs = Inputs(spark, data_dir)
    require_columns(inputs.delivery_workbooks, ["landed_ts"], DELIVERY_WORKBOOKS.name)
    books = MonthlyBooks(spark, output or new_scratch_path(spark, "books"))
    first_day = Period.months(month).first_day
    earlier_files = inputs.delivery_workbooks.filter(
        F.col("landed_ts") < F.lit(first_day).cast("timestamp_ntz")
    )
    books.take_over(
        earlier_files,
        inputs.ledger_snapshots,
        last_month=f"{first_day - timedelta(days=1):%Y-%m}",
    )
    books.close_month(
        month, inputs.delivery_workbooks, inputs.ledger_workbooks, inputs.override_files
    )
    return books.register()
