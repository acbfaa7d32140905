"""Row-level export of every workbook line with its source columns, cost and margin, for manual reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.operators.costs import resolve_costs
from marginmill.operators.display import LINE_HEADERS
from marginmill.operators.lines import line_margins, sales_lines
from marginmill.operators.summaries import MONTHLY
from marginmill.periods import Period
from marginmill.plans.landing import land_exports
from marginmill.plans.report import MonthScope
from marginmill.schemas import CURRENCIES, SchemaError, currency_column_name
from marginmill.sources.decoding import deduplicate_headers
from marginmill.sources.exports import DELIVERY_LAYOUT, planned_timestamp
from marginmill.sources.files import read_export_folders
from marginmill.storage.output import read_csv, overwrite_csv_partitions
from marginmill.storage.scratch import stage, workspace

# Maximum number of columns a spreadsheet supports.
COLUMNS_PER_SHEET = 16_384

# Standard headers included in every export, in output order. Extra workbook-specific columns are appended after them.
ROW_DATA_HEADERS = {
    "file_id": "File",
    "source_row": "Row",
    **DELIVERY_LAYOUT.headers,
    **{
        name: LINE_HEADERS[name]
        for name in (
            "planned_date",
            "unit_cost",
            "cost_amount",
            "margin",
            "margin_rate",
        )
    },
}

_TABLE = "row_data"


def export_row_data(
    delivery_files: DataFrame,
    ledger_files: DataFrame,
    override_files: DataFrame | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Write the dated lines from accepted files as CSV to ``output/row_data``, then read them back and return them.

    The output is partitioned by month (``YYYY-MM``) and currency, and sorted by workbook and source row.
    Values are not rounded, and the margin rate is a fraction. An invalid planned date is exported verbatim and
    returned as null. Typed tables and quarantined files are written to ``output/landed``.
    """
    spark = delivery_files.sparkSession
    scope = MonthScope(Period.months(first_month, last_month))
    deliveries, ledger, overrides = land_exports(
        delivery_files, ledger_files, override_files, f"{output}/landed"
    )
    extra_headers = _get_extra_headers(sales_lines(deliveries, scope.period))
    # Preserve all amounts in a struct, because line_margins keeps only the amount in each row's own currency.
    deliveries = deliveries.withColumn(
        "amounts",
        F.struct(*(currency_column_name("amount", code) for code in CURRENCIES)),
    )
    with workspace(spark):
        margins = line_margins(
            deliveries, stage(resolve_costs(ledger, overrides)), scope.period
        )
        lines = stage(
            margins.select("*", "amounts.*").select(
                *MONTHLY, *ROW_DATA_HEADERS, DELIVERY_LAYOUT.rest
            )
        )
        currency_dfs = [
            _format_for_export(lines, currency, extra_headers)
            for currency in CURRENCIES
        ]
        overwrite_csv_partitions(
            currency_dfs, currency_dfs[0].drop(*MONTHLY), output, _TABLE, MONTHLY, scope
        )

    columns = [*ROW_DATA_HEADERS, *(f"further_{i}" for i in range(len(extra_headers)))]
    csv_df = read_csv(
        spark, output, _TABLE, columns, dict(lines.select(*MONTHLY).dtypes)
    )
    typed_columns = {
        name: F.col(name).cast(lines.schema[name].dataType) for name in ROW_DATA_HEADERS
    }
    typed_columns["planned_date"] = planned_timestamp().alias("planned_ts")
    return scope.rows_of(csv_df).select(*MONTHLY, *typed_columns.values())


def export_row_data_from_folders(
    spark: SparkSession,
    delivery_folder: str,
    ledger_folders: Mapping[str, str],
    override_folder: str | None,
    output: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Run :func:`export_row_data` on folders of delivery workbooks, ledgers (one folder per currency) and overrides."""
    files = read_export_folders(spark, delivery_folder, ledger_folders, override_folder)
    return export_row_data(*files, output, first_month, last_month)


def _get_extra_headers(lines: DataFrame) -> list[str]:
    """Return the source workbooks' non-standard headers. Raise ``SchemaError`` if they would not fit in a sheet."""
    max_extra_columns = COLUMNS_PER_SHEET - len(ROW_DATA_HEADERS)
    layouts = lines.select(DELIVERY_LAYOUT.rest_headers).distinct()
    headers = layouts.select(
        F.posexplode(F.from_json(DELIVERY_LAYOUT.rest_headers, "array<string>"))
    )
    header_rows = (
        headers.groupBy("col")
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "col")
        .take(max_extra_columns + 1)
    )
    if len(header_rows) > max_extra_columns:
        raise SchemaError(
            f"the delivery workbooks have more than {COLUMNS_PER_SHEET:,} different headers"
        )
    return [row.col for row in header_rows]


def _format_for_export(
    lines: DataFrame, currency: str, extra_headers: list[str]
) -> DataFrame:
    """Return one currency's lines, sorted, with data columns cast to strings and renamed to their export headers."""
    sort_columns = [*MONTHLY, "file_id", "source_row"]
    standard_headers = {
        name: header.format(currency=currency)
        for name, header in ROW_DATA_HEADERS.items()
    }
    extra_aliases = deduplicate_headers(
        extra_headers, taken=[*MONTHLY, *standard_headers.values()]
    )
    return (
        lines.filter(F.col("currency") == currency)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("further", F.from_json(DELIVERY_LAYOUT.rest, "map<string,string>"))
        .select(
            *MONTHLY,
            *(
                F.col(name).cast("string").alias(header)
                for name, header in standard_headers.items()
            ),
            *(
                F.col("further")[source].alias(header)
                for source, header in zip(extra_headers, extra_aliases)
            ),
        )
    )
