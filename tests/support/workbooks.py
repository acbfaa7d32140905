"""Build small .xlsx test files and parse workbooks with a minimal, independent reference reader."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from decimal import Decimal
from html import escape, unescape
from string import ascii_uppercase

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

DELIVERY_HEADERS = [
    "Delivery Date",
    "Delivery Date",
    "Buyer",
    "Brand",
    "Item Code",
    "Description",
    "Type 2",
    "Type 3",
    "Q'ty",
    "Discounted Amount (IDR)",
    "Discounted Amount (USD)",
]
DELIVERY_FIELDS = "delivery_ts buyer brand item_code description type2 type3 qty amount_idr amount_usd"
LEDGER_COLUMNS = {
    "item_code": "A",
    "begin_qty": "D",
    "begin_amount": "E",
    "receipt_qty": "F",
    "receipt_amount": "G",
    "landed_amount": "H",
    "unit_cost": "K",
    "end_qty": "T",
    "end_amount": "U",
}


class RawCell(str):
    """Raw cell XML, inserted verbatim between the cell's ``r`` attribute and its closing tag."""


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], settings: str = ""
) -> bytes:
    """Build an .xlsx file using shared strings, with worksheet parts numbered in reverse sheet order."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}"{value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no: int, cells: Sequence) -> str:
        cells_xml = "".join(
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(ascii_uppercase, cells)
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            render_row(row_no, cells)
            for row_no, cells in enumerate(rows, start=1)
            if cells
        )
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>'
    workbook_body = f"<workbookPr {settings}/><sheets>{sheets_xml}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_body}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_NS}">{rels_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_delivery_sheet(lines: Sequence[Mapping]) -> list[list]:
    rows = [
        [None, "planned", *(line.get(name) for name in DELIVERY_FIELDS.split())]
        for line in lines
    ]
    return [["title"], [], [], [], [], [], [None, *DELIVERY_HEADERS], *rows]


def build_ledger_sheet(items: Sequence[Mapping]) -> list[list]:
    header = {
        "item_code": "Item Code",
        "receipt_qty": "Good Receipt",
        "landed_amount": "Landed Cost",
    }
    field_by_letter = {letter: name for name, letter in LEDGER_COLUMNS.items()}
    rows = [
        [row.get(field_by_letter.get(letter)) for letter in ascii_uppercase]
        for row in [header, *items]
    ]
    return [["title"], [], [], [], *rows]


def read_sheet_cells(
    content: bytes, prefix: str
) -> tuple[str, dict[int, dict[str, str | Decimal]]]:
    """Return the selected sheet's name and non-empty cells, keyed by row and column letter, using regex parsing."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    name, rel_id = (
        [sheet for sheet in sheets if sheet[0].startswith(prefix)] or sheets
    )[0]
    target = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]

    def extract_text(xml: str) -> str:
        return unescape(re.sub(r"<f>.*?</f>|<.*?>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>.*?</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    rows: dict[int, dict] = {}
    for letter, row_no, attrs, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{target}"]
    ):
        value = (
            shared_strings[int(extract_text(body))]
            if 't="s"' in attrs
            else extract_text(body)
        )
        if value and 't="e"' not in attrs:
            rows.setdefault(int(row_no), {})[letter] = (
                value if " t=" in attrs else Decimal(value)
            )
    return name, rows
