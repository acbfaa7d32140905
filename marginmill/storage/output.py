"""Read and write tables in a job's output folder, with one plain Parquet or CSV dataset per table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marginmill.schemas import TableSchema
from marginmill.storage.folders import Folder

T = TypeVar("T")
# Given a partition's values as strings, returns whether to overwrite it even if the write has no rows for it.
PartitionPredicate = Callable[[Mapping[str, str]], bool]

# Just under the spreadsheet limit of 1,048,576 rows.
ROWS_PER_SHEET = 1_000_000

# Preserve commas, quotes, line breaks and surrounding whitespace using spreadsheet-compatible quoting.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def register_table_path(spark: SparkSession, output: str, table: str) -> str:
    """Register and return ``output/table``, raising if the path exists but was not written by this library.

    Reruns overwrite the tables of earlier runs. The registry in ``output/_tables`` prevents unrelated data from
    being overwritten if the output folder is misconfigured.
    """
    path = f"{output}/{table}"
    registry_path = f"{output}/_tables"
    if not Folder(spark, f"{registry_path}/{table}").exists():
        if Folder(spark, path).exists():
            raise FileExistsError(
                f"{path} exists but is not a table of this library; choose another output folder"
            )
        Folder(spark, registry_path).publish_text(table, "")
    return path


def overwrite_table(
    rows: DataFrame,
    output: str,
    table: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite all of ``output/table`` with ``rows`` and return the table as read back from storage.

    ``compression`` overrides the session's Parquet codec.
    """
    path = register_table_path(rows.sparkSession, output, table)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=compression)
    return _read_back(rows, path)


def overwrite_partitions(
    rows: DataFrame,
    output: str,
    table: str,
    partition_by: Sequence[str],
    rebalance: bool = True,
    scope: PartitionPredicate | None = None,
) -> DataFrame:
    """Overwrite the partitions present in ``rows``, truncate any others matching ``scope``, and return the full table.

    Rebalancing adds a shuffle, but splits large partitions across tasks and writes small ones as a single file.
    """
    path = register_table_path(rows.sparkSession, output, table)
    writer = (rows.hint("rebalance", *partition_by) if rebalance else rows).write.mode(
        "overwrite"
    )
    with _track_stale_partitions(
        rows.sparkSession, path, partition_by, scope
    ) as stale_partitions:
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        ).parquet(path)
    for partition in stale_partitions:
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(partition)
    return _read_back(rows, path)


def replace_csv(
    rows: DataFrame,
    output: str,
    table: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_SHEET,
) -> None:
    """Write ``rows`` as CSV files with headers, overwriting their partitions or, if unpartitioned, the whole table."""
    writer = rows.write.mode("overwrite").options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.csv(register_table_path(rows.sparkSession, output, table))


def overwrite_csv_partitions(
    dfs: Sequence[DataFrame],
    header_df: DataFrame,
    output: str,
    table: str,
    partition_by: Sequence[str],
    scope: PartitionPredicate | None,
    rows_per_file: int = ROWS_PER_SHEET,
) -> None:
    """Write each DataFrame in ``dfs`` as CSV to its own partitions, with its own header.

    Other partitions matching ``scope`` are overwritten with a header-only file using the columns of ``header_df``.
    """
    spark = header_df.sparkSession
    path = register_table_path(spark, output, table)
    write = partial(
        replace_csv,
        output=output,
        table=table,
        partition_by=partition_by,
        rows_per_file=rows_per_file,
    )
    with _track_stale_partitions(spark, path, partition_by, scope) as stale_partitions:
        run_concurrently(
            spark, **{f"part_{i}": partial(write, df) for i, df in enumerate(dfs)}
        )
    for partition in stale_partitions:
        header_df.limit(0).write.mode("overwrite").options(**_LOSSLESS_CSV_OPTIONS).csv(
            partition
        )


def read_csv(
    spark: SparkSession,
    output: str,
    table: str,
    columns: Sequence[str],
    partition_types: Mapping[str, str],
) -> DataFrame:
    """Read a CSV table with positional string ``columns`` and typed partition columns. Empty values become null."""
    path = f"{output}/{table}"
    schema = TableSchema(table, {**dict.fromkeys(columns, "string"), **partition_types})
    if not Folder(spark, path).exists():
        return schema.empty(spark)
    return (
        spark.read.schema(schema.ddl)
        .options(**_LOSSLESS_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def read_or_empty(spark: SparkSession, output: str, schema: TableSchema) -> DataFrame:
    """Read the table named by ``schema``, or return an empty DataFrame if it does not exist yet."""
    path = f"{output}/{schema.name}"
    return (
        spark.read.schema(schema.ddl).parquet(path)
        if Folder(spark, path).exists()
        else schema.empty(spark)
    )


def run_concurrently(spark: SparkSession, **actions: Callable[[], T]) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def _track_stale_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    scope: PartitionPredicate | None,
) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the partitions in ``scope`` whose file listing did not change."""
    partitions = [(path, {})] if scope else []
    for column in partition_by:
        partitions = [
            (f"{folder}/{name}", values | {column: name.removeprefix(f"{column}=")})
            for folder, values in partitions
            for name in Folder(spark, folder).names()
            if name.startswith(f"{column}=")
        ]
    files_before = {
        folder: Folder(spark, folder).names()
        for folder, values in partitions
        if scope(values)
    }
    stale_partitions: list[str] = []
    yield stale_partitions
    stale_partitions += [
        folder
        for folder, files in files_before.items()
        if Folder(spark, folder).names() == files
    ]


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    # Pass the schema explicitly because an empty partitioned table has no files to infer it from.
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*map("`{}`".format, rows.columns))
    )
