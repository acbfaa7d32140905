"""Batch and streaming readers for the landed input tables in a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marginmill import schemas
from marginmill.schemas import TableSchema, require_columns
from marginmill.sources.files import file_stream_reader
from marginmill.storage.folders import Folder


class Tables:
    """Reads ``<folder>/<table>.parquet`` (a single file or a dataset) and validates that required columns exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, schema: TableSchema) -> str:
        return f"{self.folder}/{schema.name}.parquet"

    def read(self, schema: TableSchema) -> DataFrame:
        # Read with the stored schema first: applying the declared schema would fill missing columns with nulls.
        return schema.conform(self.spark.read.parquet(self.path(schema)))

    def stream(
        self, schema: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream using its declared schema."""
        reader = file_stream_reader(self.spark, schema.ddl, files_per_batch)
        if Folder(self.spark, self.path(schema)).is_file():
            # File streams require a folder or a glob, so match a single file with a glob.
            return reader.parquet(f"{self.folder}/{{{schema.name}.parquet}}")
        return reader.parquet(self.path(schema))

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.read(schemas.DELIVERIES)

    @cached_property
    def posted_deliveries(self) -> DataFrame:
        """The deliveries table, validated to include the line key columns and the posting timestamp."""
        require_columns(
            self.deliveries,
            ["delivery_no", "line_no", "posted_ts"],
            schemas.DELIVERIES.name,
        )
        return self.deliveries

    @cached_property
    def inventory_ledger(self) -> DataFrame:
        return self.read(schemas.INVENTORY_LEDGER)

    @cached_property
    def ledger_snapshots(self) -> DataFrame:
        return self.read(schemas.LEDGER_SNAPSHOTS)

    @cached_property
    def cost_overrides(self) -> DataFrame | None:
        """The manual cost overrides, or ``None`` if the table does not exist."""
        if not Folder(self.spark, self.path(schemas.COST_OVERRIDES)).exists():
            return None
        return self.read(schemas.COST_OVERRIDES)

    @cached_property
    def ap_invoices(self) -> DataFrame:
        return self.read(schemas.AP_INVOICES)

    @cached_property
    def item_renames(self) -> DataFrame:
        return self.read(schemas.ITEM_RENAMES)

    @cached_property
    def delivery_workbooks(self) -> DataFrame:
        return self.read(schemas.DELIVERY_WORKBOOKS)

    @cached_property
    def ledger_workbooks(self) -> DataFrame:
        return self.read(schemas.LEDGER_WORKBOOKS)

    @cached_property
    def override_files(self) -> DataFrame:
        return self.read(schemas.OVERRIDE_FILES)
