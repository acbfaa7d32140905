"""Tests for report jobs: written output, partition overwrites on rerun, and failure recovery."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest

from marginmill import (
    SchemaError,
    close_months,
    run_report,
    schemas,
)
from marginmill.cli import main
from marginmill.plans import report
from marginmill.plans.close import closed_months
from marginmill.plans.validation import validate_deliveries
from marginmill.queries.catalog import all_queries, cross_check_sql
from marginmill.queries.inputs import Inputs
from marginmill.queries.reports import workbook_margin_report
from tests.support import example as example_rows
from tests.support.rows import make_records, table, values, write_table
from tests.support.workbooks import (
    build_delivery_sheet,
    build_ledger_sheet,
    build_workbook,
)

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


def list_month_files(output: str, month: date) -> set[Path]:
    return set(Path(output).glob(f"*/report_month={month}/**/*.parquet"))


def read_report_csvs(
    output: str, month: date, currency: str, summary: str
) -> list[list[list[str]]]:
    files = sorted(
        Path(
            output, f"printed_{summary}/report_month={month}/currency={currency}"
        ).glob("*.csv")
    )
    return [read_csv_records(file) for file in files]


def read_csv_records(file: Path) -> list[list[str]]:
    with file.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def test_rerun_overwrites_only_target_month_in_all_tables(spark, example, output):
    cost_inputs = example.inventory_ledger, example.cost_overrides
    first_run = run_report(example.deliveries, *cost_inputs, output)
    assert first_run.monthly.line_margins.count() == 18
    assert values(first_run.uncovered.totals) == [(40, 2, 2)]
    july_files = list_month_files(output, JULY)

    corrected = table(
        spark,
        schemas.DELIVERIES,
        [{"buyer": None, "item_code": "A", "qty": 1, "amount_idr": 80}],
    )
    second_run = run_report(
        corrected, *cost_inputs, output, "2026-06", "2026-06", run_no=2
    )
    assert july_files and list_month_files(output, JULY) == july_files
    for stored in vars(second_run.monthly).values():
        assert values(stored.select("report_month", "run_no").distinct()) == [
            (JUNE, 2),
            (JULY, 1),
        ]
    assert values(second_run.uncovered.summary, "month_label uncovered_idr") == [
        ("2026-06", 0),
        ("TOTAL", 0),
    ]
    assert (
        second_run.uncovered.by_code.isEmpty() and second_run.uncovered.detail.isEmpty()
    )


def test_output_file_count_does_not_grow_with_task_count(large_scale, data_dir, output):
    inputs = Inputs(large_scale, data_dir)
    report.write_lines(
        inputs.deliveries.repartition(16), inputs.costs, output, report.MonthScope()
    )
    assert len(list_month_files(output, JUNE)) == len(schemas.CURRENCIES)


def test_missing_column_raises_before_writing_output(example, output):
    with pytest.raises(SchemaError, match="amount_usd"):
        run_report(
            example.deliveries.drop("amount_usd"),
            example.inventory_ledger,
            None,
            output,
        )
    assert not Path(output).exists()


def test_does_not_overwrite_externally_created_folder(example, output):
    external_file = Path(output, "checked_deliveries", "notes.txt")
    external_file.parent.mkdir(parents=True)
    external_file.write_text("keep")
    with pytest.raises(FileExistsError):
        validate_deliveries(example.deliveries, output)
    assert external_file.read_text() == "keep"


def test_close_skips_closed_months_and_reprocesses_partial_writes(
    spark, example, output, monkeypatch
):
    def build_snapshots(june_cost: str):
        rows = make_records(
            "snapshot_month item_code unit_cost",
            (JUNE, "A", june_cost),
            (JULY, "A", "90"),
        )
        return table(spark, schemas.LEDGER_SNAPSHOTS, rows)

    close_months(
        example.deliveries, build_snapshots("60"), None, output, last_month="2026-06"
    )
    june_files = list_month_files(output, JUNE)

    def raise_connection_error(*_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(report, "summarize", raise_connection_error)
        close_months(example.deliveries, build_snapshots("1"), None, output)
    assert list_month_files(output, JULY)
    assert values(closed_months(spark, output), "report_month") == [(JUNE,), (JUNE,)]

    register = close_months(
        example.deliveries, build_snapshots("1"), None, output
    ).filter("currency = 'IDR'")
    assert values(register, "report_month line_count margin run_no") == [
        (JUNE, 8, 80, 1),
        (JULY, 1, 10, 2),
    ]
    assert list_month_files(output, JUNE) == june_files
    assert (
        close_months(example.deliveries, build_snapshots("1"), None, output).count()
        == 4
    )


def test_validation_preserves_all_rows_and_quarantines_null_dates(spark, output):
    rows = make_records(
        "delivery_ts item_code qty",
        ("2026-06-01", "A", 1),
        ("2026-06-01", "A\t", None),
        (None, "", 1),
    )
    deliveries = table(
        spark,
        schemas.DELIVERIES,
        [row | {"amount_idr": 1, "amount_usd": 1} for row in rows],
    )
    validate_deliveries(deliveries, output)
    stored = spark.read.parquet(f"{output}/checked_deliveries")
    assert values(stored.select(*deliveries.columns)) == values(deliveries)
    assert values(stored, "delivery_no outcome failed_rules") == [
        (1, "accepted", []),
        (2, "accepted", ["no_qty", "padded_code"]),
        (3, "quarantine", ["no_date"]),
    ]
    with pytest.raises(SchemaError, match="qty is double"):
        validate_deliveries(
            deliveries.withColumn("qty", deliveries.qty.cast("double")), output
        )


class TestCommandLine:
    @pytest.fixture
    def export_options(self, tmp_path) -> list[str]:
        """Write the example month's exports plus one synthetic corrupt workbook, and return the CLI arguments."""
        contents = {
            "deliveries/june.xlsx": build_workbook(
                {"6.2.1": build_delivery_sheet(example_rows.DELIVERIES)}
            ),
            "deliveries/broken.xlsx": b"",
            "overrides/manual.csv": b"Item Code,P_Price(IDR),P_Price(USD)\nF,70,8.75\n",
        }
        for currency in schemas.CURRENCIES:
            ledger = [
                row
                for row in example_rows.LEDGER
                if row.get("currency", "IDR") == currency
            ]
            contents[f"{currency}/stock.xlsx"] = build_workbook(
                {"9.2": build_ledger_sheet(ledger)}
            )
        for name, content in contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
        return f"--deliveries {tmp_path}/deliveries --ledger IDR {tmp_path}/IDR --ledger USD {tmp_path}/USD".split()

    def test_builds_formatted_summaries_from_export_folders(
        self, spark, export_options, tmp_path, output, capsys
    ):
        month_args = ["--first-month", "2026-06", "--last-month", "2026-06"]
        main(
            [
                "workbooks",
                *export_options,
                "--overrides",
                f"{tmp_path}/overrides",
                *month_args,
                "--output",
                output,
            ]
        )
        assert "sales analysis report 2026-06 USD" in capsys.readouterr().out
        [[_, total, *_]] = read_report_csvs(output, JUNE, "IDR", "brand")
        assert total == ["TOTAL", "1,000", "380", "39.6%", "96.0%", "100.0%", "100.0%"]
        assert not list_month_files(output, JULY)
        [[_, (title, _, sales_rate, cost_rate, warning)]] = read_report_csvs(
            output, JUNE, "USD", "header"
        )
        assert (title, sales_rate, cost_rate) == (
            "SALES ANALYSIS for Jun 2026 (USD)",
            "10",
            "8",
        )
        assert warning.startswith("Coverage 96.0%")
        [[headers, *lines]] = read_report_csvs(output, JUNE, "IDR", "lines")
        first = dict(zip(headers, min(lines)))
        assert (len(lines), first["Planned Date"], first["Delivery Date"]) == (
            8,
            "planned",
            "2026-06-01 00:00:00",
        )
        assert [
            float(first[f"{name}(IDR)"]) for name in ("P_Price", "P_Amount", "Margin")
        ] == [60, 120, 80]
        assert first["Margin(%)"] == "40.0%"
        [uncovered_file] = Path(output, "printed_uncovered_by_code").glob("part-*")
        assert [",".join(record) for record in read_csv_records(uncovered_file)] == [
            "Item Code,Description,Brand,Type 3,Type 2,Qty,Sales_IDR,Rows",
            "G,g,b3,Tire,t1,4.000,30.0000,1",
        ]

        main(
            [
                "month",
                "2026",
                "6",
                "--data",
                f"{output}/landed",
                "--output",
                f"{output}/june",
            ]
        )
        assert "|TOTAL|1,000|380|39.6%|96.0%|" in capsys.readouterr().out.replace(
            " ", ""
        )

    def test_ingests_months_incrementally_and_closes_with_monthly_ledgers(
        self, spark, tmp_path, output
    ):
        landing_dir = tmp_path / "data"
        may_files_by_run = []
        for month, cost in (("2026-05", 60), ("2026-06", 70)):
            sales = [(f"{month}-09", "A", 1, 100), ("2026-04-30", "A", 1, 100)]
            sheets = {
                "sales": {
                    "6.2.1": build_delivery_sheet(
                        make_records("delivery_ts item_code qty amount_idr", *sales)
                    )
                },
                "stock": {
                    "9.2": build_ledger_sheet([{"item_code": "A", "unit_cost": cost}])
                },
            }
            for kind, content in sheets.items():
                (tmp_path / month / kind).mkdir(parents=True)
                (tmp_path / month / kind / "export.xlsx").write_bytes(
                    build_workbook(content)
                )
            export_args = f"--deliveries {tmp_path}/{month}/sales --ledger IDR {tmp_path}/{month}/stock"
            main(f"land {export_args} --month {month} --output {landing_dir}".split())
            may_files_by_run.append(set(landing_dir.glob(f"*/*_month={MAY}/*.parquet")))
        assert (
            len(may_files_by_run[0]) == 2 and may_files_by_run[0] == may_files_by_run[1]
        )
        assert (
            spark.read.parquet(
                f"{landing_dir}/set_aside/2026-06/other_deliveries"
            ).count()
            == 1
        )

        main(["close", "--data", str(landing_dir), "--output", output])
        register = closed_months(spark, output).filter("currency = 'IDR'")
        assert values(register, "report_month margin") == [(MAY, 40), (JUNE, 30)]

        queries = all_queries()
        assert values(queries["cost_table"](spark, landing_dir), "unit_cost") == [(70,)]
        counts = {
            "duplicate_delivery_lines": 0,
            "delivery_validation": 10,
            "delivery_upsert": 2,
            "late_line_refresh": 0,
        }
        assert {
            name: queries[name](spark, landing_dir).count() for name in counts
        } == counts
        assert not queries["month_rerun"](spark, landing_dir).isEmpty()
        with pytest.raises(SchemaError, match="description"):
            queries["similar_item_costs"](spark, landing_dir)

    def test_row_data_is_exported_from_folders(
        self, spark, export_options, output, capsys
    ):
        main(["rows", *export_options, "--last-month", "2026-06", "--output", output])
        stdout = capsys.readouterr().out.replace(" ", "")
        assert "|2026-06-01|USD|8|" in stdout and "2026-07" not in stdout

    def test_report_pack_uses_given_run_date(self, example, output):
        main(
            f"pack --data {example.folder} --first-month 2026-07 --run-date 2026-08-03 --output {output}".split()
        )
        heading_files = Path(output).glob("reports/*/*/sheet=heading/*.csv")
        assert [read_csv_records(file)[1][2] for file in heading_files] == [
            "Date : Aug-03, 2026"
        ] * 2

    def test_check_reports_only_invalid_files(self, spark, export_options, capsys):
        main(["check", *export_options])
        stdout = capsys.readouterr().out
        assert "broken.xlsx" in stdout and "june.xlsx" not in stdout

    def test_missing_required_column_exits_with_clear_message(
        self, example, tmp_path, output
    ):
        example.deliveries.drop("qty").write.parquet(f"{tmp_path}/deliveries.parquet")
        with pytest.raises(SystemExit, match="deliveries lacks required columns: qty"):
            main(["report", "--data", str(tmp_path), "--output", output])

    def test_ingest_without_overrides_leaves_manual_cost_item_uncovered(
        self, spark, export_options, output, capsys
    ):
        main(["land", *export_options, "--output", output])
        main(["uncovered", "--data", output, "--output", output])
        assert "|140.0000|3|3|" in capsys.readouterr().out.replace(" ", "")

    def test_query_result_is_saved_under_query_name(self, spark, example, output):
        main(["query", "cost_table", "--data", example.folder, "--output", output])
        assert values(spark.read.parquet(f"{output}/cost_table")) == values(
            example.costs
        )
