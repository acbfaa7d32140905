"""Estimates of a DataFrame's size and required task count, made without running a Spark job."""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Approximate memory per row in a task that joins and then sorts or aggregates. On disk a row is twenty times smaller.
_IN_MEMORY_ROW_BYTES = 512
_MAX_TASKS = 2000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on the input files and tends to be too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(table) <= _sql_conf(table).autoBroadcastJoinThreshold()


def fits_one_task(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.files.openCostInBytes``, below which Spark does not split a scan."""
    return estimated_bytes(df) <= _sql_conf(df).filesOpenCostInBytes()


def fits_tasks(df: DataFrame, num_tasks: float) -> bool:
    """Check whether ``df`` fits in ``num_tasks`` tasks of at most ``spark.sql.files.maxPartitionBytes`` each."""
    return estimated_bytes(df) <= num_tasks * _sql_conf(df).filesMaxPartitionBytes()


def saturates_cluster(df: DataFrame) -> bool:
    """Check whether the DataFrame's input is large enough to run a scan task on every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return input_bytes(df) >= num_cores * _sql_conf(df).filesOpenCostInBytes()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _sql_conf(df).numShufflePartitions()


def estimate_task_count(df: DataFrame, row_count: float) -> int:
    """How many tasks can hold so many rows in memory, each about ``spark.sql.files.maxPartitionBytes`` of them.

    Spark sizes its tasks by compressed bytes instead. There are at most 2,000, or the session's shuffle partitions.
    """
    tasks_by_size = math.ceil(
        row_count * _IN_MEMORY_ROW_BYTES / _sql_conf(df).filesMaxPartitionBytes()
    )
    return min(max(tasks_by_size, 1), max(shuffle_partitions(df), _MAX_TASKS))


def repartition_by_size(df: DataFrame, key: str, bytes_per_task: int) -> DataFrame:
    """Repartition before a step that costs far more per byte than the scan Spark sizes its tasks for.

    The partition count is capped at the session's shuffle partitions, but is never less than one per core.
    """
    tasks_by_size = min(input_bytes(df) // bytes_per_task, shuffle_partitions(df))
    return df.repartition(
        max(tasks_by_size, df.sparkSession.sparkContext.defaultParallelism), key
    )


def _sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
