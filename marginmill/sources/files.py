"""Read raw export folders as *file tables*: one row per file with ``file_id``, ``file_name`` and ``file_bytes``.

Folders are read recursively. Files are identified by their full ``file_path``, and ``file_name`` is relative to the
folder, so same-named exports in different subfolders do not collide. ``landed_ts`` is the modification time in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marginmill.scale.ordering import with_running_totals
from marginmill.storage.folders import Folder
from marginmill.storage.scratch import stage

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_WORKBOOK_GLOB = "*.xlsx"
# File streams silently skip files more than maxFileAge (default: 7 days) older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the files matching ``pattern`` and assign IDs in path order. Contents are read only on executors."""
    scan_df = _scan(spark, folder, pattern)
    ids_df = stage(
        with_running_totals(_list_input_files(scan_df), [], ["file_path"]).selectExpr(
            "row_pos AS file_id", "file_path"
        )
    )
    files_df = _select_file_contents(scan_df).unionByName(
        _find_empty_files(scan_df), allowMissingColumns=True
    )
    return _build_file_table(files_df.join(ids_df, "file_path", "left"), folder)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's .xlsx files as a file table."""
    return read_folder(spark, folder, _WORKBOOK_GLOB)


def read_ledger_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Union the .xlsx files from each currency's folder, adding a ``currency`` column."""
    return reduce(
        DataFrame.unionByName,
        (
            read_workbook_folder(spark, path).withColumn("currency", F.lit(code))
            for code, path in folders.items()
        ),
    )


def read_override_folder(spark: SparkSession, folder: str | None) -> DataFrame | None:
    """Read a folder's .csv files. Overrides are optional, so return ``None`` if the folder is unset or missing."""
    if folder is None or not Folder(spark, folder).exists():
        return None
    return read_folder(spark, folder, "*.csv")


def read_export_folders(
    spark: SparkSession,
    delivery_folder: str,
    ledger_folders: Mapping[str, str],
    override_folder: str | None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the delivery, ledger and override file tables."""
    return (
        read_workbook_folder(spark, delivery_folder),
        read_ledger_folders(spark, ledger_folders),
        read_override_folder(spark, override_folder),
    )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes each incoming file once, regardless of its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the .xlsx files that arrive in a folder. ``file_id`` is a hash of the file path.

    Move files into the folder only once fully written. Zero-byte files are skipped; see :func:`find_empty_workbooks`.
    """
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    scan_df = reader.load(
        str(folder), pathGlobFilter=_WORKBOOK_GLOB, recursiveFileLookup=True
    )
    return _build_file_table(
        _select_file_contents(scan_df).withColumn("file_id", F.xxhash64("file_path")),
        folder,
    )


def find_empty_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte workbooks currently in the folder, which :func:`stream_workbook_folder` skips."""
    empty_files_df = _find_empty_files(_scan(spark, folder, _WORKBOOK_GLOB)).withColumn(
        "landed_ts", F.lit(None).cast("timestamp_ntz")
    )
    return _build_file_table(
        empty_files_df.withColumn("file_id", F.xxhash64("file_path")), folder
    )


def source_folder(files_df: DataFrame) -> str | None:
    """Return the source folder of a file table or stream, or ``None`` if it was read from a stored table."""
    return (
        files_df.schema["file_path"].metadata.get("folder")
        if "file_path" in files_df.columns
        else None
    )


def _scan(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def _select_file_contents(scan_df: DataFrame) -> DataFrame:
    mtime_expr = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS landed_ts"
    return scan_df.select(
        _uri_to_path("_metadata.file_path"),
        F.expr(mtime_expr),
        F.col("content").alias("file_bytes"),
    )


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the scan's input file paths as a DataFrame, without copying them from the JVM to Python."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(_uri_to_path("value"))


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Find zero-byte files so that validation can report them. Spark lists these files but does not scan them."""
    empty_files_df = _list_input_files(scan_df).join(
        _select_file_contents(scan_df).select("file_path"), "file_path", "left_anti"
    )
    return empty_files_df.withColumn("file_bytes", F.lit(b""))


def _uri_to_path(uri: str) -> Column:
    return F.expr(
        f"url_decode(replace(regexp_replace({uri}, '^[^/]*(//[^/]*)?', ''), '+', '%2B')) AS file_path"
    )


def _build_file_table(files_df: DataFrame, folder: str) -> DataFrame:
    root = Folder(files_df.sparkSession, folder).absolute_path().rstrip("/") + "/"
    path = F.col("file_path")
    relative_path = F.when(
        path.startswith(root), F.substr(path, F.lit(len(root) + 1))
    ).otherwise(path)
    path_with_metadata = path.alias("file_path", metadata={"folder": str(folder)})
    return files_df.select(
        "file_id",
        relative_path.alias("file_name"),
        path_with_metadata,
        "landed_ts",
        "file_bytes",
    )
