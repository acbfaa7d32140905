"""Month-end close: report each month once using its ledger snapshot. Closed months are not rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators.costs import resolve_monthly_costs
from marginmill.operators.lines import months_with_sales
from marginmill.periods import Period
from marginmill.plans.report import require_report_columns, write_months
from marginmill.schemas import AMOUNT_SUM_TYPE, MARGIN_TYPE, TableSchema
from marginmill.storage.output import read_or_empty

CLOSED_MONTHS = TableSchema(
    "closed_months",
    {
        "report_month": "date",
        "currency": "string",
        "line_count": "bigint",
        "costed_lines": "bigint",
        "sales": AMOUNT_SUM_TYPE,
        "costed_sales": AMOUNT_SUM_TYPE,
        "margin": MARGIN_TYPE,
        "margin_rate": "double",
        "coverage": "double",
        "run_no": "int",
    },
)


def closed_months(spark: SparkSession, output: str) -> DataFrame:
    """Read the control table of closed months, with their totals and the run that closed them."""
    return read_or_empty(spark, output, CLOSED_MONTHS)


def close_months(
    deliveries: DataFrame,
    snapshots: DataFrame,
    overrides: DataFrame | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Close the open months in the range (``YYYY-MM``) that have sales lines, and return the control table.

    A month is marked closed only after all its tables are written, so an interrupted run leaves it open
    and the next run rewrites it in full. ``run_no`` defaults to the highest recorded run number plus one.
    """
    spark = deliveries.sparkSession
    require_report_columns(deliveries)
    # Small enough to collect: one entry per closed month.
    run_by_month = dict(
        closed_months(spark, output).select("report_month", "run_no").collect()
    )
    requested_months = months_with_sales(
        deliveries, Period.months(first_month, last_month)
    )
    open_months = [month for month in requested_months if month not in run_by_month]
    if open_months:
        period = Period.months(f"{open_months[0]:%Y-%m}", f"{open_months[-1]:%Y-%m}")
        open_month_snapshots = snapshots.filter(
            F.col("snapshot_month").isin(open_months)
        )
        costs = resolve_monthly_costs(open_month_snapshots, overrides, open_months)
        run_no = run_no or max(run_by_month.values(), default=0) + 1
        tables = write_months(
            deliveries, costs, output, period, run_no, spared=list(run_by_month)
        )
        closed = tables.monthly_totals.filter(
            F.col("report_month").isin(open_months)
        ).select(*CLOSED_MONTHS.columns)
        # Write all of a month's currencies to the same file so that they are committed atomically.
        closed.repartition("report_month").write.mode("append").parquet(
            f"{output}/{CLOSED_MONTHS.name}"
        )
    return closed_months(spark, output)
