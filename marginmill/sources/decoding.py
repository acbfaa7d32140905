"""Parse individual workbooks and CSV files inside Spark tasks. This is the only ingestion step that runs in Python.

Cells are emitted as strings, leaving numeric casts to Spark. The module is serialized with the tasks, so it
imports nothing from this package and the package does not need to be installed on executors.
"""

from __future__ import annotations

import csv
import io
import json
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

OK = "ok"
UNREADABLE = "unreadable"
MISSING_HEADER = "missing_header"
BAD_DATE = "bad_date"

_ROWS_PER_BATCH = 10_000
# Epochs for Excel serial dates in the default (1900) and 1904 date systems.
_EXCEL_EPOCH = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", re.ASCII)
# Far above Excel's row limit; a row number at or above this value indicates a corrupt file.
ROW_LIMIT = 2**31

Cell = str | Decimal
# Pairs of (row number, non-empty cells keyed by column number). Both numbers are 1-based.
Rows = Iterator[tuple[int, dict[int, Cell]]]


@dataclass(frozen=True)
class Layout:
    """Field-to-column mapping for one export type.

    ``headers`` maps a field to its header text. The leftmost match is used unless ``occurrence`` selects another.
    ``letters`` maps a field to a fixed column letter. A layout without a ``sheet_prefix`` describes CSV files.
    An invalid value in ``dates`` rejects the file, while an invalid value in ``informal_dates`` is kept as is.
    ``rest`` names the field that stores cells under unmapped headers as a JSON object. ``rest_headers`` names the
    field that stores those headers as a JSON list, including headers whose cells are empty.
    """

    header_row: int
    headers: Mapping[str, str]
    sheet_prefix: str | None = None
    occurrence: Mapping[str, int] = field(default_factory=dict)
    letters: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    informal_dates: tuple[str, ...] = ()
    rest: str | None = None
    rest_headers: str | None = None

    @property
    def fields(self) -> list[str]:
        return [
            *self.headers,
            *self.letters,
            *filter(None, [self.rest, self.rest_headers]),
        ]


@dataclass(frozen=True)
class Sheet:
    """The rows of a worksheet or CSV file. ``name`` is ``None`` for CSV files."""

    rows: Rows
    name: str | None = None
    day_zero: datetime = _EXCEL_EPOCH


def make_batch_decoder(
    layout: Layout, schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that applies :func:`decode_file` to each row's ``file_bytes``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        records = (
            record for file in files for record in _decode_with_metadata(file, layout)
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return decode_batches


def decode_file(content: bytes, layout: Layout) -> list[dict]:
    """Return a file status record, followed by one record per data row if the ``status`` is ok."""
    try:
        is_csv = layout.sheet_prefix is None
        return _decode_sheet(
            (
                Sheet(parse_csv_rows(content))
                if is_csv
                else open_sheet(content, layout.sheet_prefix)
            ),
            layout,
        )
    except Exception as error:
        # Each decompressor and parser raises its own exception types, and one bad file must not fail the others.
        return [{"status": UNREADABLE, "reason": f"{type(error).__name__}: {error}"}]


def parse_csv_rows(content: bytes) -> Rows:
    """Yield the rows of a UTF-8 CSV file. Empty lines are skipped and do not affect row numbering."""
    text = content.decode("utf-8-sig")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    for row_number, record in enumerate(records, start=1):
        yield row_number, {
            column: value for column, value in enumerate(record, start=1) if value
        }


def open_sheet(content: bytes, prefix: str) -> Sheet:
    """Open the first .xlsx worksheet whose name starts with ``prefix``, falling back to the first worksheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    is_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    sheets = workbook.findall("{*}sheets/{*}sheet")
    sheet = next(
        (sheet for sheet in sheets if sheet.attrib["name"].startswith(prefix)),
        sheets[0],
    )
    [rel_id] = (value for name, value in sheet.attrib.items() if name.endswith("}id"))
    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = parts[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings") and part in archive.namelist():
            shared_strings = [
                _parse_rich_text(item) for item in _iter_elements(archive, part, "si")
            ]
    rows = _parse_sheet_rows(
        _iter_elements(archive, parts[rel_id], "row"), shared_strings
    )
    return Sheet(
        rows, sheet.attrib["name"], _EXCEL_EPOCH_1904 if is_1904 else _EXCEL_EPOCH
    )


def deduplicate_headers(headers: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append ``(2)``, ``(3)``, etc. to headers that are duplicated or already in ``taken``, ignoring case."""
    seen = {header.lower() for header in taken}
    unique_headers = []
    for header in headers:
        candidate, suffix = header, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{header} ({suffix})"
        seen.add(candidate.lower())
        unique_headers.append(candidate)
    return unique_headers


def _decode_with_metadata(file: dict, layout: Layout) -> Iterator[dict]:
    """Decode a file and add its metadata to each record. Only a rejected file's status record keeps the raw bytes."""
    content = file.pop("file_bytes")
    status_record, *records = decode_file(content, layout)
    yield file | status_record | {
        "file_bytes": None if status_record["status"] == OK else content
    }
    yield from (file | record for record in records)


def _decode_sheet(sheet: Sheet, layout: Layout) -> list[dict]:
    """Decode and validate a sheet, continuing past validation errors so that rejected files also get a row count."""
    columns, extra_headers, sheet_metadata, records, date_errors = {}, {}, {}, [], []
    for row_number, cells in sheet.rows:
        if row_number == layout.header_row:
            columns = _locate_columns(layout, cells)
            extra_headers = _extra_headers(cells, columns.values())
            if layout.rest_headers and extra_headers:
                sheet_metadata = {
                    layout.rest_headers: json.dumps(
                        list(extra_headers.values()), ensure_ascii=False
                    )
                }
        elif row_number > layout.header_row and cells:
            record = {
                name: _as_text(cells[column])
                for name, column in columns.items()
                if column in cells
            }
            for name in record.keys() & layout.dates:
                try:
                    record[name] = _as_datetime(cells[columns[name]], sheet.day_zero)
                except (ValueError, ArithmeticError):
                    date_errors.append(
                        f"row {row_number}: {record[name]!r} is not a date"
                    )
            for name in record.keys() & layout.informal_dates:
                with suppress(ValueError, ArithmeticError):
                    record[name] = str(
                        _as_datetime(cells[columns[name]], sheet.day_zero)
                    ).removesuffix(" 00:00:00")
            if layout.rest and (
                extra_columns := sorted(extra_headers.keys() & cells.keys())
            ):
                extra_cells = {
                    extra_headers[column]: _as_text(cells[column])
                    for column in extra_columns
                }
                record[layout.rest] = json.dumps(extra_cells, ensure_ascii=False)
            records.append(record | sheet_metadata | {"source_row": row_number})

    status_record = {"sheet_name": sheet.name, "data_rows": len(records)}
    missing = [
        text
        for name, text in layout.headers.items()
        if name not in (*columns, *layout.optional)
    ]
    if missing:
        return [
            status_record
            | {
                "status": MISSING_HEADER,
                "reason": f"no column for {', '.join(missing)}",
            }
        ]
    if date_errors:
        return [status_record | {"status": BAD_DATE, "reason": date_errors[0]}]
    return [status_record | {"status": OK}, *records]


def _parse_sheet_rows(
    elements: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Rows:
    """Parse row elements. A row or cell without an explicit reference takes the position after the previous one."""
    row_number = 0
    for row in elements:
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        if not 0 < row_number < ROW_LIMIT:
            raise ValueError(f"{row_number} is not a row number")
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                cells[column] = value
        yield row_number, cells


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream matching XML elements, clearing each after use to avoid holding a large sheet's full tree in memory."""
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_rich_text(item: ElementTree.Element) -> str:
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    """Return a cell's stored value, or an empty string for blank and error cells."""
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v", "")
    if cell_type == "e" or not raw_value:
        return ""
    if cell_type == "n":
        return Decimal(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    if cell_type == "d":
        return f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}"
    return raw_value


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _locate_columns(layout: Layout, header: Mapping[int, Cell]) -> dict[str, int]:
    columns = {name: _column_number(letter) for name, letter in layout.letters.items()}
    for name, text in layout.headers.items():
        matches = sorted(column for column, value in header.items() if value == text)
        occurrence = layout.occurrence.get(name, 1)
        if len(matches) >= occurrence:
            columns[name] = matches[occurrence - 1]
    return columns


def _extra_headers(
    header: Mapping[int, Cell], mapped_columns: Iterable[int]
) -> dict[int, str]:
    """Return the deduplicated headers of columns that the layout does not map, keyed by column number."""
    header_names = {column: _as_text(header[column]) for column in sorted(header)}
    mapped_headers = [
        header_names.pop(column) for column in mapped_columns if column in header_names
    ]
    return dict(
        zip(header_names, deduplicate_headers(header_names.values(), mapped_headers))
    )


def _as_text(value: Cell) -> str:
    """Convert a cell to a string, expanding scientific notation so a code stored as 7.0000372E7 becomes 70000372."""
    if isinstance(value, str):
        return value
    if not value.is_finite() or abs(value.adjusted()) > 400:
        return str(value)
    integer_part, _, fractional_part = f"{value:f}".partition(".")
    return f"{integer_part}.{fractional_part}".rstrip("0").rstrip(".")


def _as_datetime(value: Cell, epoch: datetime) -> datetime:
    if isinstance(value, Decimal):
        return epoch + timedelta(
            seconds=int((value * 86_400).quantize(1, ROUND_HALF_UP))
        )
    if not _DATE_PATTERN.fullmatch(value):
        raise ValueError(value)
    return datetime.fromisoformat(value)
