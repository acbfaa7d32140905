"""The ERP's three kinds of export, turned from file tables into typed rows.

A workbook is a zip archive and cannot be split, so files are the unit of parallelism. A file that cannot be
used gets a verdict saying why and never stops the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginmill.functions.numbers import parse_decimal, parse_integer
from marginmill.operators.costs import parse_ledger_cells, valid_override_prices
from marginmill.scale.sizes import repartition_by_size
from marginmill.schemas import (
    COST_OVERRIDES,
    DELIVERIES,
    INVENTORY_LEDGER,
    LEDGER_NUMERIC_COLUMNS,
    TableSchema,
)
from marginmill.sources import decoding
from marginmill.sources.decoding import Layout
from marginmill.sources.files import source_folder

cloudpickle.register_pickle_by_value(decoding)

# Parsing zipped XML is about a hundred times slower than scanning Parquet, so tasks get far fewer bytes.
_BYTES_PER_TASK = 8 << 20

_FILE_METADATA_COLUMNS = ("file_id", "file_name", "landed_ts", "currency")
_FILE_STATUS_COLUMNS = {
    "status": "string",
    "reason": "string",
    "sheet_name": "string",
    "data_rows": "bigint",
    "file_bytes": "binary",
}

# The sheets, header rows, header texts and column letters of the exports.
DELIVERY_LAYOUT = Layout(
    sheet_prefix="6.2.1",
    header_row=7,
    headers={
        "delivery_no": "Doc No",
        "line_no": "Line",
        "planned_date": "Delivery Date",
        "delivery_ts": "Delivery Date",
        "buyer": "Buyer",
        "brand": "Brand",
        "item_code": "Item Code",
        "description": "Description",
        "type2": "Type 2",
        "type3": "Type 3",
        "qty": "Q'ty",
        "amount_idr": "Discounted Amount (IDR)",
        "amount_usd": "Discounted Amount (USD)",
        "remarks": "Remarks",
    },
    # The first 'Delivery Date' is the planned one.
    occurrence={"delivery_ts": 2},
    optional=("delivery_no", "line_no", "planned_date", "remarks"),
    dates=("delivery_ts",),
    informal_dates=("planned_date",),
    rest="other_cells",
    rest_headers="other_headers",
)
LEDGER_LAYOUT = Layout(
    sheet_prefix="9.2",
    header_row=5,
    headers={
        "item_code": "Item Code",
        "receipt_qty": "Good Receipt",
        "landed_amount": "Landed Cost",
    },
    letters={
        "begin_qty": "D",
        "begin_amount": "E",
        "receipt_amount": "G",
        "unit_cost": "K",
        "end_qty": "T",
        "end_amount": "U",
    },
)
OVERRIDE_LAYOUT = Layout(
    header_row=1,
    headers={
        "item_code": "Item Code",
        "price_idr": "P_Price(IDR)",
        "price_usd": "P_Price(USD)",
    },
    optional=("price_idr", "price_usd"),
)

# The columns of a delivery line that was landed from a workbook.
LANDED_LINE_COLUMNS = {
    "file_id": "bigint",
    "source_row": "bigint",
    **DELIVERIES.columns,
    **dict.fromkeys(("planned_date", "other_cells", "other_headers"), "string"),
}


@dataclass(frozen=True)
class ExportSpec:
    """One kind of export: the input table it lands as, its layout, and how its cells become typed columns."""

    kind: str
    table: str
    layout: Layout
    to_typed: Callable[[DataFrame], DataFrame]

    def decode(self, files: DataFrame) -> DataFrame:
        """Open each file once. Split the result with :meth:`rows` and :meth:`verdicts`."""
        origin = {
            name: data_type
            for name, data_type in files.dtypes
            if name in _FILE_METADATA_COLUMNS
        }
        cells = {
            name: "timestamp_ntz" if name in self.layout.dates else "string"
            for name in self.layout.fields
        }
        records = TableSchema(
            self.kind,
            {**origin, "source_row": "bigint", **cells, **_FILE_STATUS_COLUMNS},
        )
        schema = StructType.fromDDL(records.ddl)
        contents = files.select(*origin, "file_bytes")
        # The scan of a folder already gives each task only a few files.
        if source_folder(files) is None:
            contents = repartition_by_size(contents, "file_id", _BYTES_PER_TASK)
        return contents.mapInArrow(
            decoding.make_batch_decoder(self.layout, to_arrow_schema(schema)), schema
        )

    def rows(self, decoded: DataFrame) -> DataFrame:
        """The typed rows of the accepted files, identified by ``file_id`` and ``source_row``."""
        return self.to_typed(
            decoded.where("status IS NULL").drop("file_name", *_FILE_STATUS_COLUMNS)
        )

    def verdicts(self, decoded: DataFrame) -> DataFrame:
        """One row per file with its ``status`` and what was found in it; if rejected, also the reason and its bytes."""
        return decoded.where("status IS NOT NULL").select(
            F.lit(self.kind).alias("file_kind"),
            "file_id",
            "file_name",
            "status",
            "sheet_name",
            (~F.col("sheet_name").startswith(self.layout.sheet_prefix or "")).alias(
                "used_fallback"
            ),
            "data_rows",
            "reason",
            "file_bytes",
        )


def planned_timestamp() -> Column:
    """A landed line's ``planned_date`` as a timestamp, or null where the cell held no date."""
    typed = F.col("planned_date")
    return F.when(
        typed.rlike(r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"), typed
    ).try_cast("timestamp_ntz")


def _cast_deliveries(cells: DataFrame) -> DataFrame:
    types = DELIVERIES.columns
    numbers = {
        name: parse_decimal(name, types[name])
        for name in ("qty", "amount_idr", "amount_usd")
    }
    ids = {
        name: parse_integer(name, types[name]) for name in ("delivery_no", "line_no")
    }
    # A workbook does not say when a line was booked, so the arrival of its file stands in for that.
    return cells.withColumns(numbers | ids).withColumnRenamed("landed_ts", "posted_ts")


def _cast_ledger(cells: DataFrame) -> DataFrame:
    return parse_ledger_cells(cells).select(
        "file_id", "source_row", "currency", "item_code", *LEDGER_NUMERIC_COLUMNS
    )


def _cast_overrides(cells: DataFrame) -> DataFrame:
    return valid_override_prices(cells).select(
        "file_id", "source_row", "currency", "item_code", "price"
    )


DELIVERY_EXPORT = ExportSpec(
    "delivery", DELIVERIES.name, DELIVERY_LAYOUT, _cast_deliveries
)
LEDGER_EXPORT = ExportSpec("ledger", INVENTORY_LEDGER.name, LEDGER_LAYOUT, _cast_ledger)
OVERRIDE_EXPORT = ExportSpec(
    "override", COST_OVERRIDES.name, OVERRIDE_LAYOUT, _cast_overrides
)
