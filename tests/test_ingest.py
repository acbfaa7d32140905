"""Tests for raw export ingestion. All files written here, including the corrupt ones, are synthetic."""

from __future__ import annotations

import io
import random
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from marginmill.operators.costs import resolve_costs
from marginmill.operators.quality import override_audit
from marginmill.plans.landing import validate_workbooks, land_files
from marginmill.queries import ingest
from marginmill.schemas import (
    DELIVERY_WORKBOOKS,
    INVENTORY_LEDGER,
    LEDGER_WORKBOOKS,
    OVERRIDE_FILES,
)
from marginmill.sources.decoding import decode_file
from marginmill.sources.exports import DELIVERY_EXPORT, LEDGER_EXPORT, OVERRIDE_EXPORT
from marginmill.sources.files import (
    read_ledger_folders,
    read_override_folder,
    read_workbook_folder,
)
from tests.support.rows import table, values
from tests.support.sessions import explain_plan
from tests.support.workbooks import (
    DELIVERY_HEADERS,
    LEDGER_COLUMNS,
    RawCell,
    build_delivery_sheet,
    build_ledger_sheet,
    read_sheet_cells,
    build_workbook,
)


def files(spark, schema, *contents: bytes):
    return table(spark, schema, [{"file_bytes": content} for content in contents])


def build_delivery_workbook(*lines: dict) -> bytes:
    return build_workbook({"6.2.1 lines": build_delivery_sheet(lines)})


def test_parses_all_cell_types(spark, output):
    content = build_delivery_workbook(
        {"delivery_ts": 46174.999999, "item_code": "7.0 & <b> ", "qty": " 1.0005\xa0"},
        {
            "delivery_ts": "2026-06-03 04:05:06",
            "item_code": RawCell("><v>7.0000372E7</v>"),
            "qty": "1,200",
        },
        {
            "delivery_ts": "2026-06-04",
            "item_code": RawCell(' t="e"><v>#N/A</v>'),
            "qty": RawCell("><f>1+2</f><v>3</v>"),
        },
        {
            "item_code": RawCell(
                ' t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></is>'
            )
        },
        {
            "delivery_ts": "",
            "item_code": RawCell(' t="str"><f>A1</f><v>derived</v>'),
            "qty": RawCell(' s="1">'),
        },
        {
            "delivery_ts": RawCell(' t="d"><v>2026-06-05T06:00:00</v>'),
            "item_code": 100,
            "qty": 1e30,
        },
    )
    lines = land_files(
        files(spark, DELIVERY_WORKBOOKS, content), DELIVERY_EXPORT, output
    )
    assert values(lines, "source_row delivery_ts item_code qty") == [
        (8, datetime(2026, 6, 2), "7.0 & <b> ", Decimal("1.001")),
        (9, datetime(2026, 6, 3, 4, 5, 6), "70000372", None),
        (10, datetime(2026, 6, 4), None, 3),
        (11, None, "rich", None),
        (12, None, "derived", None),
        (13, datetime(2026, 6, 5, 6), "100", None),
    ]


def test_serial_dates_use_workbook_date_system():
    content = build_workbook(
        {"6.2.1": build_delivery_sheet([{"delivery_ts": 44712}])},
        settings='date1904="1"',
    )
    _, line = decode_file(content, DELIVERY_EXPORT.layout)
    assert line["delivery_ts"] == datetime(2026, 6, 1)


def test_quarantines_invalid_files_and_ingests_valid_files(spark, output):
    valid_sheet = build_delivery_sheet([{"delivery_ts": "2026-06-01", "buyer": "kept"}])
    with_footer = [
        *valid_sheet,
        [],
        [None, "", RawCell(' s="1">')],
        [None] * 20 + ["footer"],
    ]
    one_date_column = [
        [cell for position, cell in enumerate(row) if position != 1]
        for row in valid_sheet
    ]
    deliveries = files(
        spark,
        DELIVERY_WORKBOOKS,
        build_workbook(
            {"cover": [["x"]], "6.2.1 final": with_footer, "6.2.1 draft": [["x"]]}
        ),
        build_workbook({"Sheet1": valid_sheet[:7], "notes": [["x"]]}),
        build_workbook({"6.2.1": one_date_column}),
        build_delivery_workbook(
            {"delivery_ts": "2026-06-01"}, {"delivery_ts": "2026-02-30"}
        ),
        build_delivery_workbook({"delivery_ts": "2026-06-01"})[:-30],
        build_workbook({}),
        b"",
    )
    validation_results = validate_workbooks(deliveries, files(spark, LEDGER_WORKBOOKS))
    assert values(
        validation_results, "file_id status sheet_name used_fallback data_rows"
    ) == [
        (1, "ok", "6.2.1 final", False, 2),
        (2, "ok", "Sheet1", True, 0),
        (3, "missing_header", "6.2.1", False, 1),
        (4, "bad_date", "6.2.1 lines", False, 2),
        *((file_id, "unreadable", None, None, None) for file_id in (5, 6, 7)),
    ]
    lines = land_files(deliveries, DELIVERY_EXPORT, output)
    assert values(lines, "file_id source_row buyer") == [(1, 8, "kept"), (1, 11, None)]
    quarantine = spark.read.parquet(f"{output}/delivery_quarantine")
    assert values(quarantine, "file_id file_bytes") == values(
        deliveries.filter("file_id > 2"), "file_id file_bytes"
    )
    reasons = dict(values(quarantine, "file_id reason"))
    assert (reasons[3], reasons[4]) == (
        "no column for Delivery Date",
        "row 9: '2026-02-30' is not a date",
    )


def test_decoding_corrupt_files_never_raises():
    intact = build_delivery_workbook({"delivery_ts": 46174, "item_code": "A", "qty": 1})
    rng = random.Random(6)
    truncated = [intact[:size] for size in range(len(intact))]
    corrupted = [
        intact[:i] + bytes([byte]) + intact[i + 1 :]
        for i in range(len(intact))
        for byte in (0, 12, 14, 255)
    ]
    for content in [*truncated, *corrupted, rng.randbytes(500)]:
        for export in (DELIVERY_EXPORT, OVERRIDE_EXPORT):
            validation_result, *rows = decode_file(content, export.layout)
            assert validation_result["status"] == "ok" or not rows


def test_resolves_ledger_columns_by_header_or_letter(spark, output):
    sheet = build_ledger_sheet(
        [{name: index for index, name in enumerate(LEDGER_COLUMNS)}, {"unit_cost": "-"}]
    )
    reordered = [[*row[1:2], *row[:1], *row[2:]] for row in sheet]
    exports = files(
        spark,
        LEDGER_WORKBOOKS,
        build_workbook({"9.2": reordered}),
        build_workbook({"9.2": sheet[1:]}),
    )
    assert values(land_files(exports, LEDGER_EXPORT, output)) == [
        (1, 6, "IDR", "0", 1, 2, 3, 4, 5, 6, 7, 8),
        (1, 7, "IDR", *[None] * 9),
    ]


def test_parses_override_csv_records_and_quarantines_invalid_files(spark, output):
    exports = files(
        spark,
        OVERRIDE_FILES,
        '\N{BYTE ORDER MARK}P_Price(USD),Note,Item Code\r\n1,"two\r\nlines", A \r\n\r\n-2,,"B,""b"""\r\n3\r\n'.encode(),
        b'\nItem Code,P_Price(IDR),P_Price(USD)\n ,0\nC,"1,200",$4\n,5,5\nC,1e3,0.5',
        b"Article,P_Price(IDR)\nA,1\n",
        "Item Code,P_Price(IDR)\n\xe9,1\n".encode("latin-1"),
        b"",
    )
    assert values(land_files(exports, OVERRIDE_EXPORT, output)) == [
        (1, 2, "USD", "A", 1),
        (1, 3, "USD", 'B,"b"', -2),
        (2, 2, "IDR", "", 0),
        (2, 5, "IDR", "C", 1000),
        (2, 5, "USD", "C", Decimal("0.5")),
    ]
    quarantine = values(
        spark.read.parquet(f"{output}/override_quarantine"), "file_id status"
    )
    assert quarantine == [
        (3, "missing_header"),
        (4, "unreadable"),
        (5, "missing_header"),
    ]


def test_assigns_file_ids_in_name_order_and_keeps_empty_files(spark, tmp_path):
    for name, content in {
        "b 100%.xlsx": b"second",
        "a+.xlsx": b"first",
        "c.xlsx": b"",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (1, "a+.xlsx", b"first"),
        (2, "b 100%.xlsx", b"second"),
        (3, "c.xlsx", b""),
    ]
    assert (
        values(read_workbook_folder(spark, tmp_path), "file_id file_name file_bytes")
        == expected
    )
    ledgers = read_ledger_folders(spark, {"USD": tmp_path})
    assert values(ledgers, "file_id file_name file_bytes currency") == [
        (*row, "USD") for row in expected
    ]


def test_files_with_same_name_are_each_ingested_and_shuffled_once(
    large_scale, tmp_path, output
):
    for branch, amount in (("branch=a", 100), ("branch=b", 5), ("Süd", 2)):
        (tmp_path / "in" / branch).mkdir(parents=True)
        (tmp_path / "in" / branch / "export.xlsx").write_bytes(
            build_delivery_workbook({"amount_idr": amount})
        )
    exports = read_workbook_folder(large_scale, tmp_path / "in")
    assert values(
        land_files(exports, DELIVERY_EXPORT, output), "file_id amount_idr"
    ) == [(1, 2), (2, 100), (3, 5)]
    assert (
        len(
            re.findall(
                r"Exchange\nInput.*file_bytes",
                explain_plan(DELIVERY_EXPORT.decode(exports)),
            )
        )
        == 1
    )


def test_quarantines_corrupt_lzma_archive_and_row_number_overflow(spark, output):
    def repack_workbook(compression: int, old: bytes = b"", new: bytes = b"") -> bytes:
        source = zipfile.ZipFile(io.BytesIO(build_delivery_workbook({"qty": 1})))
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", compression) as archive:
            for name in source.namelist():
                archive.writestr(name, source.read(name).replace(old, new))
        return buffer.getvalue()

    intact = repack_workbook(zipfile.ZIP_LZMA)
    row_overflow = repack_workbook(
        zipfile.ZIP_STORED, b'<row r="8">', b'<row r="%d">' % 2**64
    )
    exports = files(
        spark,
        DELIVERY_WORKBOOKS,
        intact,
        intact[:80] + bytes(40) + intact[120:],
        row_overflow,
    )
    assert values(land_files(exports, DELIVERY_EXPORT, output), "file_id qty") == [
        (1, 1)
    ]
    reasons = dict(
        values(spark.read.parquet(f"{output}/delivery_quarantine"), "file_id reason")
    )
    assert reasons[2].startswith("LZMAError") and reasons[3].endswith(
        "is not a row number"
    )


def test_preserves_planned_date_and_extra_columns_of_any_type():
    sheet = build_delivery_sheet([{"qty": 1}, {"qty": 2}])
    sheet[-1][1] = 46174
    sheet[-3] += ["Truck", "Seats"]
    sheet[-1] += ["blue", 2]
    _, *lines = decode_file(build_workbook({"6.2.1": sheet}), DELIVERY_EXPORT.layout)
    assert [line["planned_date"] for line in lines] == ["planned", "2026-06-01"]
    assert [line.get("other_cells") for line in lines] == [
        None,
        '{"Truck": "blue", "Seats": "2"}',
    ]


def test_override_audit_respects_file_order(spark, output):
    exports = files(
        spark,
        OVERRIDE_FILES,
        b"Item Code,P_Price(IDR)\nB,1\nA,10\n",
        b"Item Code,P_Price(IDR)\nA,20\n",
    )
    overrides = land_files(exports, OVERRIDE_EXPORT, output)
    ledger = INVENTORY_LEDGER.empty(spark)
    applied = values(
        override_audit(ledger, overrides).filter("status = 'applied'"),
        "item_code price",
    )
    assert (
        applied
        == values(resolve_costs(ledger, overrides), "item_code unit_cost")
        == [("A", 20), ("B", 1)]
    )


def test_missing_or_empty_override_folder_yields_no_overrides(spark, tmp_path, output):
    assert read_override_folder(spark, tmp_path / "missing") is None
    assert land_files(
        read_override_folder(spark, tmp_path), OVERRIDE_EXPORT, output
    ).isEmpty()


class TestAgainstReferenceReader:
    @staticmethod
    def number(cell, scale: int):
        text = str(cell).strip()
        if re.fullmatch(r"[+-]?[\d.]+(E[+-]?\d+)?", text, re.IGNORECASE):
            return Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return None

    @staticmethod
    def label(cell):
        return None if cell is None else str(cell)

    @staticmethod
    def moment(cell):
        if isinstance(cell, Decimal):
            return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
        return cell and datetime.strptime(
            cell, "%Y-%m-%d %H:%M:%S" if " " in cell else "%Y-%m-%d"
        )

    @staticmethod
    def readable(path, sheet_prefix):
        for file in pq.read_table(path).to_pylist():
            try:
                yield file, read_sheet_cells(file["file_bytes"], sheet_prefix)[1]
            except zipfile.BadZipFile:
                continue

    def delivery_lines(self, rows):
        letters = {header: letter for letter, header in sorted(rows[7].items())}
        if list(rows[7].values()).count("Delivery Date") < 2:
            raise KeyError("Delivery Date")
        for row_no in (row_no for row_no in rows if row_no > 7):
            timestamp, *labels, qty, idr, usd = (
                rows[row_no].get(letters[header]) for header in DELIVERY_HEADERS[1:]
            )
            amounts = self.number(qty, 3), self.number(idr, 4), self.number(usd, 4)
            yield row_no, self.moment(timestamp), *map(self.label, labels), *amounts

    def test_delivery_lines_and_validation_results(self, spark, data_root):
        folder, expected = data_root / "sf0.1", []
        for file, rows in self.readable(folder / "delivery_workbooks.parquet", "6.2.1"):
            try:
                expected += [
                    (file["file_id"], *line) for line in self.delivery_lines(rows)
                ]
            except (KeyError, ValueError):
                continue
        assert values(ingest.ingest_delivery_workbooks(spark, folder)) == sorted(
            expected
        )

        validation_results = (
            ingest.workbook_header_check(spark, folder)
            .filter("file_kind = 'delivery'")
            .collect()
        )
        assert sum(
            result.data_rows for result in validation_results if result.status == "ok"
        ) == len(expected)
        assert {result.status for result in validation_results} == {
            "ok",
            "unreadable",
            "missing_header",
            "bad_date",
        }

    def test_ledger_rows(self, spark, data_root):
        folder, expected = data_root / "sf0.1", []
        scales = dict(zip("DEFGHKTU", [3, 4, 3, 4, 4, 6, 3, 4]))
        for file, rows in self.readable(folder / "ledger_workbooks.parquet", "9.2"):
            for code_column in (
                letter for letter, header in rows[5].items() if header == "Item Code"
            ):
                for row_no, cells in rows.items():
                    numbers = (
                        self.number(cells.get(letter), scale)
                        for letter, scale in scales.items()
                    )
                    row = (
                        file["file_id"],
                        row_no,
                        file["currency"],
                        self.label(cells.get(code_column)),
                        *numbers,
                    )
                    expected += [row] if row_no > 5 else []
        assert values(ingest.ingest_ledger_workbooks(spark, folder)) == sorted(expected)
