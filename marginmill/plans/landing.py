"""Ingest raw exports into typed tables, so that files are parsed once and downstream jobs read Parquet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.functions.months import month_of
from marginmill.periods import Period
from marginmill.schemas import (
    DELIVERIES,
    DELIVERY_MONTH,
    INVENTORY_LEDGER,
    LEDGER_SNAPSHOTS,
    OVERRIDE_FILES,
)
from marginmill.sources.decoding import OK, ROW_LIMIT
from marginmill.sources.exports import (
    DELIVERY_EXPORT,
    LEDGER_EXPORT,
    OVERRIDE_EXPORT,
    ExportSpec,
)
from marginmill.storage.output import (
    overwrite_partitions,
    overwrite_table,
    run_concurrently,
)


def land_files(files: DataFrame, export: ExportSpec, output: str) -> DataFrame:
    """Parse ``files`` into a typed input table under the data directory ``output``, and return that table.

    Deliveries are partitioned by month, so that monthly reports benefit from partition pruning. Rejected files
    are copied to ``<kind>_quarantine`` with the rejection reason.
    """
    with accepted_rows(files, export, output) as df:
        partition_by = []
        if export is DELIVERY_EXPORT:
            df, partition_by = df.withColumn(DELIVERY_MONTH, month_of("delivery_ts")), [
                DELIVERY_MONTH
            ]
        # Parsing needs many small tasks; rebalance before writing to avoid small files.
        return overwrite_table(
            df.hint("rebalance", *partition_by),
            output,
            f"{export.table}.parquet",
            partition_by,
        )


def land_month(
    delivery_files: DataFrame,
    ledger_files: DataFrame,
    override_files: DataFrame | None,
    output: str,
    month: str,
) -> None:
    """Ingest one month's exports (``YYYY-MM``) into the data directory ``output``, leaving other months unchanged.

    The ledger becomes that month's snapshot, and also the current ledger unless a later month has been ingested.
    Overrides, if given, replace the existing table. Rejected files and lines that are undated or belong to
    another month are quarantined under ``set_aside/<month>``.
    """
    first_day = Period.months(month).first_day
    quarantine_path = f"{output}/set_aside/{month}"

    def overwrite_month_partition(df: DataFrame, table: str, column: str) -> DataFrame:
        df = df.withColumn(column, F.lit(first_day))
        target_spec = {column: str(first_day)}
        return overwrite_partitions(
            df,
            output,
            f"{table}.parquet",
            [column],
            scope=lambda spec: spec == target_spec,
        )

    with accepted_rows(delivery_files, DELIVERY_EXPORT, quarantine_path) as deliveries:
        in_month = month_of("delivery_ts").eqNullSafe(first_day)
        overwrite_table(
            deliveries.filter(~in_month).hint("rebalance"),
            quarantine_path,
            "other_deliveries",
        )
        overwrite_month_partition(
            deliveries.filter(in_month), DELIVERIES.name, DELIVERY_MONTH
        )
    with accepted_rows(ledger_files, LEDGER_EXPORT, quarantine_path) as ledger:
        renumbered_ledger = ledger.withColumn(
            "source_row", F.expr(f"file_id * {ROW_LIMIT} + source_row")
        )
        snapshot = LEDGER_SNAPSHOTS.conform(
            renumbered_ledger.withColumn("snapshot_month", F.lit(first_day))
        )
        snapshots = overwrite_month_partition(
            snapshot, LEDGER_SNAPSHOTS.name, "snapshot_month"
        )
        if snapshots.filter(F.col("snapshot_month") > first_day).isEmpty():
            overwrite_table(
                ledger.hint("rebalance"), output, f"{INVENTORY_LEDGER.name}.parquet"
            )
    if override_files is not None:
        land_files(override_files, OVERRIDE_EXPORT, output)


def land_exports(
    delivery_files: DataFrame,
    ledger_files: DataFrame,
    override_files: DataFrame | None,
    output: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest all three export types and return the deliveries, ledger and overrides.

    If no override files are given, an empty table is written to clear overrides from earlier runs.
    """
    spark = delivery_files.sparkSession
    if override_files is None:
        override_files = OVERRIDE_FILES.empty(spark)
    tables = run_concurrently(
        spark,
        deliveries=partial(land_files, delivery_files, DELIVERY_EXPORT, output),
        ledger=partial(land_files, ledger_files, LEDGER_EXPORT, output),
        overrides=partial(land_files, override_files, OVERRIDE_EXPORT, output),
    )
    return tables["deliveries"], tables["ledger"], tables["overrides"]


def validate_workbooks(delivery_files: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Return the validation result for each workbook without writing any data."""
    delivery_results = DELIVERY_EXPORT.verdicts(DELIVERY_EXPORT.decode(delivery_files))
    return delivery_results.unionByName(
        LEDGER_EXPORT.verdicts(LEDGER_EXPORT.decode(ledger_files))
    )


@contextmanager
def accepted_rows(
    files: DataFrame, export: ExportSpec, output: str
) -> Iterator[DataFrame]:
    """Parse and cache the files, quarantine rejected ones under ``output``, and yield the accepted files' rows."""
    decoded = export.decode(files).persist()
    try:
        rejected = export.verdicts(decoded).filter(f"status != '{OK}'")
        overwrite_table(rejected.hint("rebalance"), output, f"{export.kind}_quarantine")
        yield export.rows(decoded)
    finally:
        decoded.unpersist()
