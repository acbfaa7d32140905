"""Check the report pack and row data exports with Python's csv reader. The edge-case cell values are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from marginmill import schemas
from marginmill.operators.costs import resolve_costs
from marginmill.operators.lines import line_margins
from marginmill.plans import row_data
from marginmill.queries import reports
from marginmill.schemas import SchemaError
from marginmill.sources.tables import Tables
from tests.support.rows import table, values
from tests.support.workbooks import (
    RawCell,
    build_delivery_sheet,
    build_ledger_sheet,
    build_workbook,
)

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Return the header followed by the records from all part files in the folder, in file name order."""
    rows = []
    for file in sorted(folder.glob("part-*")):
        with file.open(newline="", encoding="utf-8") as stream:
            rows += list(csv.reader(stream))[1 if rows else 0 :]
    return rows


class TestRowData:
    REMARK = ' a, "b"\r\nc\\\rd\n '

    @pytest.fixture
    def files(self, spark):
        line = {
            "delivery_ts": "2026-06-09",
            "item_code": "A",
            "type3": "Others",
            "qty": 1,
            "amount_idr": 90,
        }
        wide_sheet = build_delivery_sheet([line, line, {"qty": 1}])
        standard_sheet = build_delivery_sheet([line])
        wide_sheet[6] += [
            "Doc No",
            "Line",
            "Remarks",
            "Remarks",
            "Remarks",
            "currency",
            "No. `of` axles",
        ]
        remark = RawCell(f' t="str"><v>{self.REMARK}</v>'.replace("\r", "&#13;"))
        wide_sheet[7] += [" 1e3\xa0", 2, remark, "second", "third", "IDR"]
        wide_sheet[8] += ["1.5", 2**31]
        wide_sheet[7][1] = 46143.5
        workbooks = [
            {"file_bytes": build_workbook({"6.2.1": sheet})}
            for sheet in (wide_sheet, standard_sheet)
        ]
        ledger = build_workbook(
            {"9.2": build_ledger_sheet([{"item_code": "A", "unit_cost": 60}])}
        )
        return (
            table(
                spark, schemas.DELIVERY_WORKBOOKS, [*workbooks, {"file_bytes": b"x"}]
            ),
            table(spark, schemas.LEDGER_WORKBOOKS, [{"file_bytes": ledger}]),
            None,
        )

    def test_exports_all_columns_with_unique_headers(self, spark, files, output):
        exported = row_data.export_row_data(*files, output).filter("currency = 'IDR'")
        assert values(
            exported, "file_id source_row delivery_no line_no planned_ts remarks"
        ) == [
            (1, 8, 1000, 2, datetime(2026, 5, 1, 12), self.REMARK),
            (1, 9, None, None, None, None),
            (2, 8, None, None, None, None),
        ]
        common_values = values(
            exported, "report_month brand type3 amount_usd margin margin_rate"
        )
        assert common_values == [(JUNE, "ETC", "ETC", None, 30, 1 / 3)] * 3
        headers, *lines = read_csv_rows(
            Path(output, "row_data", f"report_month={JUNE}", "currency=IDR")
        )
        extra_columns = {
            "Remarks (2)": "second",
            "Remarks (3)": "third",
            "currency (2)": "IDR",
            "No. `of` axles": "",
        }
        assert dict(zip(headers[-4:], lines[0][-4:])) == extra_columns
        assert [line[headers.index("Planned Date")] for line in lines] == [
            "2026-05-01 12:00:00",
            "planned",
            "planned",
        ]
        assert values(
            spark.read.parquet(f"{output}/landed/delivery_quarantine"), "file_id"
        ) == [(3,)]

    def test_raises_when_sheet_column_limit_is_exceeded(
        self, files, output, monkeypatch
    ):
        monkeypatch.setattr(
            row_data, "COLUMNS_PER_SHEET", len(row_data.ROW_DATA_HEADERS) + 3
        )
        with pytest.raises(SchemaError, match="different headers"):
            row_data.export_row_data(*files, output)

    def test_sample_lines_round_trip_in_source_order(
        self, large_scale, data_dir, output
    ):
        exported = reports.workbook_row_data(large_scale, data_dir, output=output)
        landed = Tables(large_scale, f"{output}/landed")
        priced_lines = line_margins(
            landed.deliveries,
            resolve_costs(landed.inventory_ledger, landed.cost_overrides),
        )
        common_columns = " ".join(
            name for name in exported.columns if name in priced_lines.columns
        )
        assert (
            values(exported, common_columns)
            == values(priced_lines, common_columns)
            != []
        )
        for folder in Path(output).glob("row_data/*/currency=*"):
            source_positions = [
                (int(file_id), int(row_no))
                for file_id, row_no, *_ in read_csv_rows(folder)[1:]
            ]
            assert source_positions == sorted(source_positions)
