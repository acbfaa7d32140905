"""Build and write the margin report.

Monthly tables are partitioned by month, and a run overwrites only the partitions in its range. A single month can
therefore be reprocessed, and a failed run is recovered by rerunning it. All months in a run are computed
together, so the number of scans does not grow with the range.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators import totals, uncovered
from marginmill.operators.costs import resolve_costs
from marginmill.operators.lines import line_margins
from marginmill.operators.summaries import MONTHLY, summarize
from marginmill.periods import ALL_TIME, Period
from marginmill.plans.landing import land_exports
from marginmill.scale.sizes import saturates_cluster, fits_broadcast
from marginmill.schemas import (
    BASE_CURRENCY,
    CURRENCIES,
    DELIVERY_MONTH,
    LINE_DIMENSIONS,
    currency_column_name,
    require_columns,
)
from marginmill.sources.files import read_export_folders
from marginmill.storage.output import (
    overwrite_partitions,
    overwrite_table,
    run_concurrently,
)
from marginmill.storage.scratch import checkpoint, stage, workspace


@dataclass(frozen=True)
class MonthScope:
    """The partitions a run overwrites: the period's months in the given currencies, excluding ``spared`` months."""

    period: Period = ALL_TIME
    currencies: Sequence[str] = CURRENCIES
    spared: Collection[date] = ()

    def __call__(self, partition: Mapping[str, str]) -> bool:
        month = date.fromisoformat(partition["report_month"])
        matches_currency = (
            "currency" not in partition or partition["currency"] in self.currencies
        )
        return (
            month in self.period.from_month_start()
            and month not in self.spared
            and matches_currency
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        in_months = self.period.from_month_start().contains("report_month") & ~F.col(
            "report_month"
        ).isin(*self.spared)
        return table.filter(in_months & F.col("currency").isin(*self.currencies))


@dataclass(frozen=True)
class MonthlyTables:
    """The monthly output tables. They contain every month in the output folder, including those from earlier runs."""

    line_margins: DataFrame
    summaries: DataFrame
    monthly_totals: DataFrame
    monthly_coverage: DataFrame
    fx_rates: DataFrame
    fx_rate_sheet: DataFrame


@dataclass(frozen=True)
class UncoveredTables:
    """The output tables of uncovered sales (sales without a cost) for the latest run's period."""

    summary: DataFrame
    by_code: DataFrame
    detail: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class Report:
    """All tables written by a report run."""

    monthly: MonthlyTables
    uncovered: UncoveredTables


def run_report(
    deliveries: DataFrame,
    ledger: DataFrame,
    overrides: DataFrame | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
    run_no: int = 1,
) -> Report:
    """Write the full report for a range of months (``YYYY-MM``; all by default), using costs from a single ledger."""
    require_report_columns(deliveries)
    period = Period.months(first_month, last_month)
    with workspace(deliveries.sparkSession):
        costs = stage(resolve_costs(ledger, overrides))
        results = run_concurrently(
            deliveries.sparkSession,
            monthly=partial(write_months, deliveries, costs, output, period, run_no),
            uncovered=partial(write_uncovered, deliveries, costs, output, period),
        )
    return Report(**results)


def run_report_from_files(
    delivery_files: DataFrame,
    ledger_files: DataFrame,
    override_files: DataFrame | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> Report:
    """Ingest the three file tables into ``output/landed`` and write the report from the accepted files."""
    deliveries, ledger, overrides = land_exports(
        delivery_files, ledger_files, override_files, f"{output}/landed"
    )
    return run_report(deliveries, ledger, overrides, output, first_month, last_month)


def run_report_from_folders(
    spark: SparkSession,
    delivery_folder: str,
    ledger_folders: Mapping[str, str],
    override_folder: str | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> Report:
    """Write the report from folders of delivery workbooks, ledgers (one folder per currency) and overrides."""
    files = read_export_folders(spark, delivery_folder, ledger_folders, override_folder)
    return run_report_from_files(*files, output, first_month, last_month)


def write_months(
    deliveries: DataFrame,
    costs: DataFrame,
    output: str,
    period: Period = ALL_TIME,
    run_no: int = 1,
    spared: Collection[date] = (),
) -> MonthlyTables:
    """Overwrite the period's partitions in every monthly table, skipping ``spared`` months.

    Rows are tagged with ``run_no``. The aggregate tables are derived from the written line margins, so costs are
    joined only once and the aggregates stay consistent with the lines even if the inputs change during the run.
    """
    spark = deliveries.sparkSession
    scope = MonthScope(period, CURRENCIES, spared)
    stored_lines = write_lines(deliveries, costs, output, scope, run_no)
    scoped_lines = scope.rows_of(stored_lines)

    def write_table(
        table: str, df: DataFrame, partition_by: Sequence[str] = ("report_month",)
    ) -> DataFrame:
        # No rebalance needed: ranking already clustered the summaries by month, and totals have few rows per month.
        tagged_df = df.withColumn("run_no", F.lit(run_no))
        return overwrite_partitions(
            tagged_df, output, table, partition_by, rebalance=False, scope=scope
        )

    def write_summaries() -> DataFrame:
        return write_table("summaries", summarize(scoped_lines), MONTHLY)

    def write_totals() -> dict[str, DataFrame]:
        totals_df = checkpoint(totals.monthly_totals(scoped_lines))
        tables = {
            "monthly_totals": totals_df,
            "monthly_coverage": totals.monthly_coverage(totals_df),
            "fx_rates": totals.implied_fx_rates(totals_df),
            "fx_rate_sheet": totals.fx_rate_sheet(totals_df),
        }
        return run_concurrently(
            spark,
            **{name: partial(write_table, name, df) for name, df in tables.items()},
        )

    results = run_concurrently(spark, summaries=write_summaries, totals=write_totals)
    return MonthlyTables(stored_lines, results["summaries"], **results["totals"])


def write_lines(
    deliveries: DataFrame,
    costs: DataFrame,
    output: str,
    scope: MonthScope,
    run_no: int = 1,
) -> DataFrame:
    """Overwrite the line margin partitions in ``scope`` and return the full stored table.

    Lines are repartitioned by month during costing, so the file count scales with the data size and each line is
    shuffled once for all currencies. A large input that is already partitioned by month skips the shuffle,
    provided the costs can be broadcast.
    """
    is_clustered = (
        DELIVERY_MONTH in deliveries.columns
        and saturates_cluster(deliveries)
        and fits_broadcast(costs)
    )
    lines = line_margins(
        deliveries, costs, scope.period, scope.currencies, by_month=not is_clustered
    )
    lines = lines.filter(~F.col("report_month").isin(*scope.spared)).withColumn(
        "run_no", F.lit(run_no)
    )
    return overwrite_partitions(
        lines, output, "line_margins", MONTHLY, rebalance=False, scope=scope
    )


def write_uncovered(
    deliveries: DataFrame,
    costs: DataFrame,
    output: str,
    period: Period = ALL_TIME,
    currency: str = BASE_CURRENCY,
) -> UncoveredTables:
    """Overwrite the uncovered sales tables with the period's sales that have no cost."""
    audited_sales = checkpoint(
        uncovered.audited_sales(deliveries, costs, period, currency)
    )
    builders = {
        "summary": uncovered.uncovered_summary,
        "by_code": uncovered.uncovered_by_code,
        "detail": uncovered.uncovered_detail,
        "totals": uncovered.uncovered_totals,
    }

    def write_table(name: str) -> DataFrame:
        return overwrite_table(
            builders[name](audited_sales, currency), output, f"uncovered_{name}"
        )

    return UncoveredTables(
        **run_concurrently(
            audited_sales.sparkSession,
            **{name: partial(write_table, name) for name in builders},
        )
    )


def require_report_columns(
    deliveries: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> None:
    """Validate that deliveries have all required columns, so a run fails before any report table is modified."""
    amount_columns = (
        currency_column_name("amount", currency) for currency in currencies
    )
    require_columns(
        deliveries,
        ["delivery_ts", *LINE_DIMENSIONS, "qty", *amount_columns],
        "deliveries",
    )
