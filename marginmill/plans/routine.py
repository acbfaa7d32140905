"""Month-end close from raw exports: ingest new delivery files, snapshot the ledger and close the month."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.functions.months import month_of
from marginmill.functions.numbers import exact_sums
from marginmill.operators.costs import resolve_monthly_costs
from marginmill.operators.lines import margin_rate, margin_sums
from marginmill.operators.summaries import MONTHLY
from marginmill.periods import Period
from marginmill.plans.close import CLOSED_MONTHS
from marginmill.plans.landing import accepted_rows, land_files
from marginmill.plans.report import write_months, write_uncovered
from marginmill.schemas import (
    AMOUNT_SUM_TYPE,
    CURRENCIES,
    DELIVERIES,
    DELIVERY_MONTH,
    LEDGER_SNAPSHOTS,
    TableSchema,
    currency_column_name,
)
from marginmill.sources.exports import (
    DELIVERY_EXPORT,
    LANDED_LINE_COLUMNS,
    LEDGER_EXPORT,
    OVERRIDE_EXPORT,
)
from marginmill.sources.files import read_export_folders, source_folder
from marginmill.storage.folders import Folder
from marginmill.storage.output import (
    read_or_empty,
    overwrite_partitions,
    run_concurrently,
)
from marginmill.storage.scratch import stage, workspace
from marginmill.storage.versioned import VersionedTable

_REPORTED_COLUMNS = ("line_count", "sales", "costed_sales", "margin", "margin_rate")


class CloseRun(NamedTuple):
    """A completed close run: the months it closed and the last landing batch included in its reports."""

    run_no: int
    first_month: str | None
    last_month: str
    landing_no: int

    @property
    def period(self) -> Period:
        return Period.months(self.first_month, self.last_month)


class MonthlyBooks:
    """A store of ingested exports and closed-month reports. Months use the ``YYYY-MM`` format.

    A landing batch is committed when its files are registered, and a close when its record is published. Both commits
    happen last, so a failed run can be retried and reruns are idempotent. Late-arriving lines for a closed month are
    ingested and counted as late; its reports are never rewritten. Only one run may write at a time.

    Monthly tables are stored in ``reports``. Each close writes its uncovered sales, overrides and rejected cost files
    to ``closes/<month>``, and each landing batch writes its rejected delivery files to ``landings/<number>``.
    """

    FILES = TableSchema("landed_files", {"file_key": "string"})
    LINES = TableSchema(
        f"{DELIVERIES.name}.parquet",
        {**LANDED_LINE_COLUMNS, DELIVERY_MONTH: "date", "landing_no": "int"},
    )
    SNAPSHOTS = TableSchema(
        f"{LEDGER_SNAPSHOTS.name}.parquet",
        {"file_id": "bigint", **LEDGER_SNAPSHOTS.columns},
    )
    TOTALS = TableSchema("monthly_totals", CLOSED_MONTHS.columns)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.reports = f"{path}/reports"
        self._files = VersionedTable(
            spark, f"{path}/{self.FILES.name}", self.FILES, ["file_key"], lambda df: df
        )
        self._closings = Folder(spark, f"{path}/closings")

    def take_over(
        self, delivery_files: DataFrame, snapshots: DataFrame, last_month: str
    ) -> None:
        """Backfill the store: close all months through ``last_month``, even empty ones, each with its own snapshot."""
        period = Period.months(last=last_month)
        close_runs = self.closings()
        if close_runs and close_runs[0].period != period:
            raise ValueError(
                f"{self.path} has closed months already, so it cannot take over earlier books"
            )
        self.land_deliveries(delivery_files)
        if not close_runs:
            self._file_snapshots(
                snapshots.filter(period.contains("snapshot_month")), period
            )
            self._close(None, last_month, overrides=None)

    def close_month(
        self,
        month: str,
        delivery_files: DataFrame,
        ledger_files: DataFrame,
        override_files: DataFrame | None = None,
    ) -> None:
        """Ingest new delivery files and, if the month is open, close it using the given ledger and overrides."""
        period = Period.months(month, month)
        self.land_deliveries(delivery_files)
        if self.is_closed(period.first_day):
            return
        folder = self._close_folder(month)
        with accepted_rows(ledger_files, LEDGER_EXPORT, folder) as ledger:
            self._file_snapshots(
                ledger.withColumn("snapshot_month", F.lit(period.first_day)), period
            )
        overrides = (
            None
            if override_files is None
            else land_files(override_files, OVERRIDE_EXPORT, folder)
        )
        self._close(month, month, overrides)

    def land_deliveries(self, files: DataFrame) -> None:
        """Append the lines from new delivery files. Previously ingested files are not parsed again.

        Files from a table are keyed by id. Files from a folder have no stable id, so they use name and content hash.
        """
        is_folder_source = source_folder(files) is not None
        file_key = (
            F.concat_ws(" ", F.sha2("file_bytes", 256), "file_name")
            if is_folder_source
            else F.col("file_id").cast("string")
        )
        landing_no = self._last_landing() + 1

        def is_current_landing(partition: Mapping[str, str]) -> bool:
            return partition["landing_no"] == str(landing_no)

        with workspace(self.spark):
            incoming_keys = files.select("file_id", file_key.alias("file_key"))
            new_keys = stage(
                incoming_keys.join(self._files.read(), "file_key", "left_anti")
            )
            if new_keys.isEmpty():
                return
            new_files = files.join(new_keys, "file_id", "left_semi")
            with accepted_rows(
                new_files, DELIVERY_EXPORT, f"{self.path}/landings/{landing_no}"
            ) as lines:
                partition_columns = {
                    DELIVERY_MONTH: month_of("delivery_ts"),
                    "landing_no": F.lit(landing_no),
                }
                overwrite_partitions(
                    lines.withColumns(partition_columns),
                    self.path,
                    self.LINES.name,
                    list(partition_columns),
                    scope=is_current_landing,
                )
            self._files.merge(new_keys, landing_no)

    def closings(self) -> list[CloseRun]:
        """Return the completed close runs, oldest first."""
        file_names = (name for name in self._closings.names() if name.endswith(".json"))
        return [
            CloseRun(**json.loads(self._closings.read_text(name)))
            for name in file_names
        ]

    def is_closed(self, day: date) -> bool:
        return any(day in close_run.period for close_run in self.closings())

    def deliveries(self) -> DataFrame:
        """Return the delivery lines from all committed landing batches."""
        return read_or_empty(self.spark, self.path, self.LINES).filter(
            F.col("landing_no") <= self._last_landing()
        )

    def register(self) -> DataFrame:
        """Return reported totals and late-arriving line counts and sales per non-empty closed month and currency."""
        close_info_cases = [
            F.when(
                close_run.period.contains("report_month"),
                F.lit([close_run.run_no, close_run.landing_no]),
            )
            for close_run in self.closings()
        ]
        close_info = F.coalesce(*close_info_cases, F.lit(None).cast("array<int>"))
        run_no = close_info[0]
        last_landing_no = close_info[1]
        amount_columns = {
            currency: currency_column_name("amount", currency)
            for currency in CURRENCIES
        }
        stack_args = ", ".join(
            f"'{currency}', {column}" for currency, column in amount_columns.items()
        )
        late_totals = (
            self.deliveries()
            .withColumnRenamed(DELIVERY_MONTH, "report_month")
            .filter(F.col("landing_no") > last_landing_no)
            .groupBy("report_month")
            .agg(
                F.count("*").alias("late_lines"),
                *exact_sums(**dict.fromkeys(amount_columns.values(), AMOUNT_SUM_TYPE)),
            )
            .selectExpr(
                "report_month",
                "late_lines",
                f"stack({len(amount_columns)}, {stack_args}) AS (currency, late_sales)",
            )
        )
        return (
            read_or_empty(self.spark, self.reports, self.TOTALS)
            .unionByName(late_totals, allowMissingColumns=True)
            .filter(run_no.isNotNull())
            .groupBy(*MONTHLY, run_no.alias("run_no"))
            .agg(
                *exact_sums(
                    line_count="bigint", late_lines="bigint", late_sales=AMOUNT_SUM_TYPE
                ),
                *margin_sums(),
            )
            .withColumn("margin_rate", margin_rate())
            .select(*MONTHLY, "run_no", *_REPORTED_COLUMNS, "late_lines", "late_sales")
        )

    def _last_landing(self) -> int:
        return max(self._files.batch_numbers(), default=0)

    def _close_folder(self, month: str) -> str:
        return f"{self.path}/closes/{month}"

    def _file_snapshots(self, ledgers: DataFrame, period: Period) -> None:
        """Overwrite the period's snapshot partitions with the given ledger rows."""

        def is_in_period(partition: Mapping[str, str]) -> bool:
            return date.fromisoformat(partition["snapshot_month"]) in period

        if "file_id" not in ledgers.columns:
            ledgers = ledgers.withColumn("file_id", F.lit(0))
        snapshots = self.SNAPSHOTS.conform(ledgers).select(*self.SNAPSHOTS.columns)
        overwrite_partitions(
            snapshots,
            self.path,
            self.SNAPSHOTS.name,
            ["snapshot_month"],
            scope=is_in_period,
        )

    def _close(
        self, first_month: str | None, last_month: str, overrides: DataFrame | None
    ) -> None:
        """Write the months' reports, then commit the close. Overrides fill in missing costs for the last month."""
        close_run = CloseRun(
            len(self.closings()) + 1, first_month, last_month, self._last_landing()
        )
        period = close_run.period
        deliveries = self.deliveries()
        snapshots = read_or_empty(self.spark, self.path, self.SNAPSHOTS).filter(
            period.contains("snapshot_month")
        )
        with workspace(self.spark):
            costs = stage(
                resolve_monthly_costs(
                    snapshots, overrides, [period.last_day.replace(day=1)]
                )
            )
            run_concurrently(
                self.spark,
                monthly=partial(
                    write_months,
                    deliveries,
                    costs,
                    self.reports,
                    period,
                    close_run.run_no,
                ),
                uncovered=partial(
                    write_uncovered,
                    deliveries,
                    costs,
                    self._close_folder(last_month),
                    period,
                ),
            )
        self._closings.publish_text(
            f"{close_run.run_no:06}.json", json.dumps(close_run._asdict())
        )


def close_month_from_folders(
    spark: SparkSession,
    month: str,
    delivery_folder: str,
    ledger_folders: Mapping[str, str],
    override_folder: str | None,
    store: str,
) -> DataFrame:
    """Close one month (``YYYY-MM``) from its export folders and return the store's register of closed months."""
    books = MonthlyBooks(spark, store)
    books.close_month(
        month,
        *read_export_folders(spark, delivery_folder, ledger_folders, override_folder),
    )
    return books.register()
