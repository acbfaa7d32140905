"""Tree aggregation of sketches for subgroups and their totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of sketches per group that a task merges at the first level of the tree.
_TASKS_PER_MERGE = 500


def rollup_sketches(
    df: DataFrame,
    group_col: str,
    detail_col: str,
    build: Sequence[Column],
    merge: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``group_col`` and ``detail_col``, and by ``group_col`` alone (null ``detail_col``), in one pass.

    ``build`` aggregates rows into sketches and ``merge`` combines them. A sketch is far larger than a sum and every
    task produces one per group, so they are pre-merged in batches of tasks before each group's final merge.
    """
    return (
        df.withColumn("_run", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}"))
        .groupBy(group_col, detail_col, "_run")
        .agg(*build)
        .groupingSets([[group_col, detail_col], [group_col]], group_col, detail_col)
        .agg(*merge)
    )
