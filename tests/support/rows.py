"""Helpers for building small test tables. Columns omitted from a row get a default value or null."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marginmill.schemas import TableSchema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_AUTO_INCREMENT_COLUMNS = (
    "source_row",
    "line_id",
    "invoice_no",
    "rename_id",
    "file_id",
    "delivery_no",
)
_DEFAULTS = {
    "currency": "IDR",
    "line_no": 1,
    "delivery_ts": "2026-06-15",
    "posted_ts": "2026-06-15",
    "landed_ts": "2026-06-15",
    "file_name": "export",
    "buyer": "buyer",
    "brand": "brand",
    "type2": "type",
    "type3": "product",
    "description": "item",
    "supplier_name": "supplier",
}


def arrow_table(schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows. IDs auto-increment from 1; dates accept ISO strings and decimals any number."""
    records = [
        {**_DEFAULTS, **dict.fromkeys(_AUTO_INCREMENT_COLUMNS, i), **row}
        for i, row in enumerate(rows, start=1)
    ]
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in records], dtype)
            for name, dtype in schema.columns.items()
        }
    )


def table(
    spark: SparkSession, schema: TableSchema, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema.ddl)


def write_table(
    data_dir: Path, schema: TableSchema, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to the table's dataset under ``data_dir``."""
    dataset_dir = data_dir / f"{schema.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pa_table = rows if isinstance(rows, pa.Table) else arrow_table(schema, rows)
    pq.write_table(
        pa_table, dataset_dir / f"{len(list(dataset_dir.iterdir())):03}.parquet"
    )


def count_stored_rows(path: str | Path) -> int:
    """Count the rows in all Parquet part files under ``path``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*.parquet")
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build dict records from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def values(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns.split()) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_arrow_array(cells: list, dtype: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        decimals = [None if cell is None else Decimal(str(cell)) for cell in cells]
        return pa.array(decimals, pa.decimal128(*map(int, decimal_match.groups())))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype
    )
    return pa.array(
        [parse(cell) if parse and isinstance(cell, str) else cell for cell in cells],
        _ARROW_TYPES[dtype],
    )
