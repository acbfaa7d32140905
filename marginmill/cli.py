"""The command line: ``python -m marginmill <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from marginmill.operators.summaries import BRAND, CUSTOMER, ITEM, MONTHLY, PRODUCT
from marginmill.operators.totals import report_headlines
from marginmill.periods import Period
from marginmill.plans.close import close_months
from marginmill.plans.landing import validate_workbooks, land_exports, land_month
from marginmill.plans.pack import publish_reports
from marginmill.plans.printing import export_report, run_month_report
from marginmill.plans.report import (
    Report,
    run_report,
    run_report_from_folders,
    write_uncovered,
)
from marginmill.plans.routine import close_month_from_folders
from marginmill.plans.row_data import export_row_data_from_folders
from marginmill.queries.catalog import all_queries
from marginmill.queries.inputs import Inputs
from marginmill.schemas import BASE_CURRENCY, CURRENCIES, SchemaError
from marginmill.session import start_session
from marginmill.sources.decoding import OK
from marginmill.sources.files import (
    read_ledger_folders,
    read_override_folder,
    read_workbook_folder,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the margin report from landed tables."""
    inputs = Inputs(spark, args.data)
    books = inputs.deliveries, inputs.inventory_ledger, inputs.cost_overrides
    _export_and_show_report(
        run_report(*books, args.output, args.first_month, args.last_month), args
    )


def workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the margin report from folders of raw exports."""
    folders = args.deliveries, dict(args.ledger), args.overrides
    _export_and_show_report(
        run_report_from_folders(
            spark, *folders, args.output, args.first_month, args.last_month
        ),
        args,
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a folder of CSV sheets for each month and currency."""
    inputs = Inputs(spark, args.data)
    books = inputs.deliveries, inputs.inventory_ledger, inputs.cost_overrides
    published = publish_reports(
        *books, args.output, args.first_month, args.last_month, args.run_date
    )
    published.orderBy(*MONTHLY).select(
        "report_name", "data_rows", "coverage_text"
    ).show(args.rows, truncate=False)


def rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every line of the raw exports with all its columns, its cost and its margin."""
    folders = args.deliveries, dict(args.ledger), args.overrides
    exported = export_row_data_from_folders(
        spark, *folders, args.output, args.first_month, args.last_month
    )
    exported.groupBy(*MONTHLY).count().orderBy(*MONTHLY).show(args.rows, truncate=False)


def routine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the new delivery workbooks, file the ledger as a month's snapshot and close that month."""
    folders = args.deliveries, dict(args.ledger), args.overrides
    close_month_from_folders(spark, args.month, *folders, args.output).orderBy(
        *MONTHLY
    ).show(args.rows, truncate=False)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the workbooks that a report would reject."""
    files = read_workbook_folder(spark, args.deliveries), read_ledger_folders(
        spark, dict(args.ledger)
    )
    validate_workbooks(*files).filter(f"status != '{OK}'").drop("file_bytes").show(
        args.rows, truncate=False
    )


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn folders of raw exports into a data folder, or add them to one as a single month."""
    files = read_workbook_folder(spark, args.deliveries), read_ledger_folders(
        spark, dict(args.ledger)
    )
    overrides = read_override_folder(spark, args.overrides)
    if args.month:
        land_month(*files, overrides, args.output, args.month)
    else:
        land_exports(*files, overrides, args.output)


def month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save and show one month's four summaries in one currency."""
    inputs = Inputs(spark, args.data)
    books = inputs.deliveries, inputs.inventory_ledger, inputs.cost_overrides
    result = run_month_report(*books, args.year, args.month, args.output, args.currency)
    result.cost_preview().show(truncate=False)
    for summary in (BRAND, PRODUCT, CUSTOMER, ITEM):
        result.table(summary).show(args.rows, truncate=False)


def uncovered(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lists of sales without a cost."""
    inputs = Inputs(spark, args.data)
    period = Period.months(args.first_month, args.last_month)
    write_uncovered(inputs.deliveries, inputs.costs, args.output, period).totals.show(
        truncate=False
    )


def close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close the open months, each with its own ledger snapshot."""
    inputs = Inputs(spark, args.data)
    books = inputs.deliveries, inputs.ledger_snapshots, inputs.cost_overrides
    register = close_months(*books, args.output, args.first_month, args.last_month)
    register.orderBy(*MONTHLY).show(args.rows, truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and show or save its result."""
    run = all_queries()[args.name]
    stores_itself = "output" in inspect.signature(run).parameters
    result = (
        run(spark, args.data, output=args.output)
        if stores_itself
        else run(spark, args.data)
    )
    if args.output and not stores_itself:
        result.write.parquet(f"{args.output}/{args.name}")
    else:
        result.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="marginmill", description="Sales-margin reporting on Apache Spark."
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--rows", type=int, default=40, help="how many rows of a result to show"
        )
        for add_options in option_groups:
            add_options(options)
        return options

    add(report, _data, _months, _output)
    add(workbooks, _exports, _overrides, _months, _output)
    publishing = add(pack, _data, _months, _output)
    publishing.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="default: today",
    )
    add(rows, _exports, _overrides, _months, _output)
    add(routine, _exports, _overrides, _output).add_argument(
        "month", type=_month_label, metavar="YYYY-MM"
    )
    add(check, _exports)
    landing = add(land, _exports, _overrides, _output)
    landing.add_argument(
        "--month",
        type=_month_label,
        metavar="YYYY-MM",
        help="keep the other months as they are",
    )
    one_month = add(month, _data, _output)
    one_month.add_argument("year", type=int)
    one_month.add_argument("month", type=int, choices=range(1, 13), metavar="month")
    one_month.add_argument("--currency", default=BASE_CURRENCY, choices=CURRENCIES)
    add(uncovered, _data, _months, _output)
    add(close, _data, _months, _output)
    named = add(query, _data)
    named.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    named.add_argument(
        "--output", help="folder for the result; streaming queries resume from it"
    )
    return root


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.command(start_session(), args)
    except (SchemaError, FileExistsError) as refusal:
        raise SystemExit(f"marginmill: {refusal}") from refusal


def _export_and_show_report(result: Report, args: argparse.Namespace) -> None:
    """Export the months asked for as CSV, and show their headlines, rates, coverage and uncovered totals."""
    period = Period.months(args.first_month, args.last_month)
    export_report(result, args.output, period)
    asked_for = period.contains("report_month")
    headlines = report_headlines(
        result.monthly.monthly_totals.filter(asked_for), date.today()
    ).orderBy(*MONTHLY)
    for shown in (
        headlines.select("report_name", "line_count", "sales", "margin_rate"),
        result.monthly.fx_rate_sheet.filter(asked_for)
        .orderBy("report_month", "row_pos")
        .drop("row_pos", "run_no"),
        result.uncovered.totals,
    ):
        shown.show(args.rows, truncate=False)


def _data(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, help="folder with the landed Parquet tables"
    )


def _output(options: argparse.ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="folder for the job's tables")


def _month_label(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def _months(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--first-month",
        type=_month_label,
        metavar="YYYY-MM",
        help="default: the earliest",
    )
    options.add_argument(
        "--last-month", type=_month_label, metavar="YYYY-MM", help="default: the latest"
    )


def _overrides(options: argparse.ArgumentParser) -> None:
    options.add_argument("--overrides", help="folder of override CSV files")


def _exports(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--deliveries", required=True, help="folder of delivery workbooks"
    )
    options.add_argument(
        "--ledger",
        required=True,
        action="append",
        nargs=2,
        metavar=("CURRENCY", "FOLDER"),
        help="a currency's folder of ledger workbooks; give one per currency",
    )
