"""Ingest raw workbooks and CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginmill.plans.landing import validate_workbooks, land_files
from marginmill.schemas import DELIVERY_MONTH
from marginmill.sources.exports import DELIVERY_EXPORT, LEDGER_EXPORT, OVERRIDE_EXPORT
from marginmill.sources.tables import Tables
from marginmill.storage.scratch import new_scratch_path


def ingest_delivery_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivery workbooks and return their lines with the required export columns."""
    files = Tables(spark, data_dir).delivery_workbooks
    lines = land_files(
        files, DELIVERY_EXPORT, output or new_scratch_path(spark, "landed")
    )
    layout = DELIVERY_EXPORT.layout
    return lines.drop(
        DELIVERY_MONTH, "posted_ts", layout.rest, layout.rest_headers, *layout.optional
    )


def ingest_ledger_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the ledger workbooks and return their rows with currency and row order."""
    files = Tables(spark, data_dir).ledger_workbooks
    return land_files(files, LEDGER_EXPORT, output or new_scratch_path(spark, "landed"))


def ingest_override_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the cost override CSV files and return one price per record and currency."""
    files = Tables(spark, data_dir).override_files
    return land_files(
        files, OVERRIDE_EXPORT, output or new_scratch_path(spark, "landed")
    )


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook is readable and has the expected sheet, required headers and valid dates."""
    tables = Tables(spark, data_dir)
    return validate_workbooks(tables.delivery_workbooks, tables.ledger_workbooks).drop(
        "reason", "file_bytes"
    )
