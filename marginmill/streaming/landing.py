"""Streaming ingestion of delivery workbooks into landing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginmill.functions.numbers import exact_sum
from marginmill.schemas import AMOUNT_SUM_TYPE, TableSchema
from marginmill.sources.decoding import OK
from marginmill.sources.exports import DELIVERY_EXPORT, LANDED_LINE_COLUMNS
from marginmill.sources.files import find_empty_workbooks, source_folder
from marginmill.storage.output import read_or_empty, overwrite_partitions
from marginmill.storage.scratch import stage, workspace
from marginmill.streaming.runner import foreach_batch_writer


class WorkbookLanding:
    """Stores the typed lines of accepted workbooks and the validation result of every workbook.

    Both tables are partitioned by batch, so a batch replayed after a restart overwrites its own
    partitions and no file is ingested twice.
    """

    LINES = TableSchema("delivery_rows", {**LANDED_LINE_COLUMNS, "batch_no": "bigint"})
    VERDICTS = TableSchema(
        "delivery_verdicts",
        {
            "file_id": "bigint",
            "file_name": "string",
            "sheet_name": "string",
            "data_rows": "bigint",
            "reason": "string",
            "file_bytes": "binary",
            "status": "string",
            "batch_no": "bigint",
        },
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def writer(self, files: DataFrame) -> DataStreamWriter:
        folder = source_folder(files)
        return foreach_batch_writer(
            files,
            self.path,
            partial(self._apply_folder_batch, folder) if folder else self.apply_batch,
        )

    def _apply_folder_batch(self, folder: str, files: DataFrame, batch_no: int) -> None:
        """Ingest the batch along with any empty files in ``folder`` that no other batch has quarantined."""
        quarantined = self.quarantine().filter(F.col("batch_no") != batch_no)
        with workspace(self.spark):
            empty_files = stage(
                find_empty_workbooks(self.spark, folder).join(
                    quarantined, "file_id", "left_anti"
                )
            )
            self.apply_batch(files.unionByName(empty_files), batch_no)

    def apply_batch(self, files: DataFrame, batch_no: int) -> None:
        decoded = DELIVERY_EXPORT.decode(files).persist()
        try:
            lines = DELIVERY_EXPORT.rows(decoded).withColumn(
                "batch_no", F.lit(batch_no)
            )
            overwrite_partitions(lines, self.path, self.LINES.name, ["batch_no"])
            validation_results = DELIVERY_EXPORT.verdicts(decoded).withColumn(
                "batch_no", F.lit(batch_no)
            )
            overwrite_partitions(
                validation_results,
                self.path,
                self.VERDICTS.name,
                ["status", "batch_no"],
            )
        finally:
            decoded.unpersist()

    def lines(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.LINES)

    def verdicts(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.VERDICTS)

    def quarantine(self) -> DataFrame:
        """Return the rejected files and their rejection reasons, which are stored in separate partitions."""
        return self.verdicts().filter(F.col("status") != OK)

    def file_totals(self) -> DataFrame:
        """Return each file's acceptance flag, ingested line count, sales totals and delivery date range."""
        return (
            self.lines()
            .unionByName(self.verdicts(), allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.bool_or(F.col("status") == OK).alias("accepted"),
                F.count("source_row").alias("line_count"),
                exact_sum("amount_idr", AMOUNT_SUM_TYPE).alias("sales_idr"),
                exact_sum("amount_usd", AMOUNT_SUM_TYPE).alias("sales_usd"),
                F.min("delivery_ts").alias("first_delivery_ts"),
                F.max("delivery_ts").alias("last_delivery_ts"),
            )
        )
