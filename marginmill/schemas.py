"""Input table schemas and the decimal types used for monetary values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(15,3)"
AMOUNT_TYPE = "decimal(24,4)"
PRICE_TYPE = "decimal(20,6)"
QUANTITY_SUM_TYPE = "decimal(25,3)"
AMOUNT_SUM_TYPE = "decimal(34,4)"
# Matches the scale of price * quantity (9), so costs, margins and their sums are never rounded.
MARGIN_TYPE = "decimal(38,9)"

BASE_CURRENCY = "IDR"
FOREIGN_CURRENCY = "USD"
CURRENCIES = (BASE_CURRENCY, FOREIGN_CURRENCY)


def currency_column_name(measure: str, currency: str) -> str:
    """Return the column name for a measure in the given currency, such as ``amount_idr``."""
    return f"{measure}_{currency.lower()}"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(rows: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`SchemaError` if any of ``columns`` is missing from ``rows``."""
    present = set(rows.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class TableSchema:
    """A table's name and column types. Inputs may omit ``optional`` columns and include extra columns."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``limit(0)`` lets Spark optimize away the scan."""
        return spark.createDataFrame([], self.ddl).limit(0)

    def require(self, rows: DataFrame) -> None:
        """Raise :class:`SchemaError` if a required column is missing."""
        require_columns(
            rows,
            (column for column in self.columns if column not in self.optional),
            self.name,
        )

    def check(self, rows: DataFrame) -> None:
        """Raise :class:`SchemaError` if any declared column, even an optional one, is missing or has the wrong type."""
        require_columns(rows, self.columns, self.name)
        mismatches = [
            f"{name} is {actual}, not {self.columns[name]}"
            for name, actual in self._mistyped(rows)
        ]
        if mismatches:
            raise SchemaError(
                f"{self.name} has wrong column types: {'; '.join(mismatches)}"
            )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Validate that the required columns exist, then cast columns to their declared types."""
        self.require(rows)
        casts = {
            name: F.col(name).cast(self.columns[name])
            for name, _ in self._mistyped(rows)
        }
        return rows.withColumns(casts) if casts else rows

    def _mistyped(self, rows: DataFrame) -> list[tuple[str, str]]:
        return [
            (name, actual)
            for name, actual in rows.dtypes
            if self.columns.get(name, actual) != actual
        ]


# Numeric inventory ledger columns and their target types. Exports provide them as strings.
LEDGER_NUMERIC_COLUMNS = {
    "begin_qty": QUANTITY_TYPE,
    "begin_amount": AMOUNT_TYPE,
    "receipt_qty": QUANTITY_TYPE,
    "receipt_amount": AMOUNT_TYPE,
    "landed_amount": AMOUNT_TYPE,
    "unit_cost": PRICE_TYPE,
    "end_qty": QUANTITY_TYPE,
    "end_amount": AMOUNT_TYPE,
}

# Optional partition column for deliveries: delivery_ts truncated to the first day of the month.
DELIVERY_MONTH = "delivery_month"

LINE_DIMENSIONS = ("buyer", "brand", "item_code", "description", "type2", "type3")

DELIVERIES = TableSchema(
    "deliveries",
    {
        "delivery_no": "bigint",
        "line_no": "int",
        "delivery_ts": "timestamp_ntz",
        "posted_ts": "timestamp_ntz",
        **dict.fromkeys(LINE_DIMENSIONS, "string"),
        "qty": QUANTITY_TYPE,
        "amount_idr": AMOUNT_TYPE,
        "amount_usd": AMOUNT_TYPE,
        "remarks": "string",
    },
    optional=("delivery_no", "line_no", "posted_ts", "remarks"),
)

INVENTORY_LEDGER = TableSchema(
    "inventory_ledger",
    {
        "source_row": "bigint",
        "currency": "string",
        "item_code": "string",
        "description": "string",
        **dict.fromkeys(LEDGER_NUMERIC_COLUMNS, "string"),
    },
    optional=("description",),
)

LEDGER_SNAPSHOTS = TableSchema(
    "ledger_snapshots",
    {
        "source_row": "bigint",
        "snapshot_month": "date",
        "currency": "string",
        "item_code": "string",
        **dict.fromkeys(LEDGER_NUMERIC_COLUMNS, "string"),
    },
)

COST_OVERRIDES = TableSchema(
    "cost_overrides",
    {
        "source_row": "bigint",
        "item_code": "string",
        "price_idr": "string",
        "price_usd": "string",
    },
    optional=("price_idr", "price_usd"),
)

AP_INVOICES = TableSchema(
    "ap_invoices",
    {
        "line_id": "bigint",
        "invoice_no": "bigint",
        "invoice_date": "date",
        "posted_ts": "timestamp_ntz",
        "supplier_name": "string",
        "item_code": "string",
        "qty": QUANTITY_TYPE,
        "unit_price": PRICE_TYPE,
        "memo": "string",
        "is_incidental": "boolean",
    },
    optional=("posted_ts", "memo", "is_incidental"),
)

ITEM_RENAMES = TableSchema(
    "item_renames",
    {
        "rename_id": "bigint",
        "old_code": "string",
        "new_code": "string",
        "renamed_on": "date",
    },
    optional=("rename_id", "renamed_on"),
)

_RAW_FILE_COLUMNS = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_ts": "timestamp_ntz",
    "file_bytes": "binary",
}

DELIVERY_WORKBOOKS = TableSchema(
    "delivery_workbooks", _RAW_FILE_COLUMNS, optional=("landed_ts",)
)
LEDGER_WORKBOOKS = TableSchema(
    "ledger_workbooks",
    {**_RAW_FILE_COLUMNS, "currency": "string"},
    optional=("landed_ts",),
)
OVERRIDE_FILES = TableSchema(
    "override_files", _RAW_FILE_COLUMNS, optional=("landed_ts",)
)
