"""Row numbers and running sums within groups that are too large for one task.

A plain window sends each group to a single task. Here the rows are range-partitioned in their final order,
which splits a large group into consecutive slices. Each slice is numbered and summed independently, and only
one row per slice is needed to compute the offsets from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from marginmill.storage.scratch import checkpoint

SLICE_COLUMN = "slice_no"


def with_running_totals(
    df: DataFrame,
    scope: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str] = (),
    few_scopes: bool = False,
) -> DataFrame:
    """Add a 1-based ``row_pos`` within each scope, and ``running_<m>`` and ``total_<m>`` for each measure.

    ``scope`` lists the grouping columns; if empty, all rows form one group. ``order_by`` must have no ties, and
    running sums require non-null measures. Spark prunes added columns that the caller does not use. The column
    ``slice_no`` increases with the sort order, and each slice fits in one task.

    Set ``few_scopes`` if the number of scopes is bounded, as with months and currencies. There is then at most
    one offset row per scope and partition boundary, and these are broadcast.
    """
    if not scope:
        return with_running_totals(
            df.withColumn("_scope", F.lit(0)), ["_scope"], order_by, measures, True
        ).drop("_scope")
    sliced = checkpoint(
        df.repartitionByRange(*scope, *order_by)
        .sortWithinPartitions(*scope, *order_by)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() AS _serial",
        )
    )
    # Structs compare null fields as equal, so the join key is null-safe and rows with a null scope are kept.
    slice_key = F.struct(*scope, SLICE_COLUMN)
    offsets = (
        _slice_offsets(sliced, scope, measures)
        .withColumn("_slice_key", slice_key)
        .drop(*scope, SLICE_COLUMN)
    )
    joined = sliced.withColumn("_slice_key", slice_key).join(
        F.broadcast(offsets) if few_scopes else offsets, "_slice_key"
    )

    window = (
        Window.partitionBy("_slice_key")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = {"row_pos": F.expr("_serial + _serial_to_position")}
    for name in measures:
        sum_type = _with_precision_headroom(joined.schema[f"total_{name}"].dataType)
        new_cols[f"running_{name}"] = F.col(f"_carry_{name}").cast(sum_type) + F.sum(
            name
        ).over(window).cast(sum_type)
    temp_cols = [
        "_slice_key",
        "_serial",
        "_serial_to_position",
        *(f"_carry_{name}" for name in measures),
    ]
    return joined.withColumns(new_cols).drop(*temp_cols)


def _slice_offsets(
    sliced: DataFrame, scope: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each scope and slice, compute the offsets from the preceding slices and the totals for the scope."""
    slices = sliced.groupBy(*scope, SLICE_COLUMN).agg(
        F.expr("count(*) AS _size"),
        F.expr("min(_serial) AS _first_serial"),
        *(F.sum(name).alias(name) for name in measures),
    )
    scope_window = Window.partitionBy(*scope).orderBy(SLICE_COLUMN)
    preceding_window = scope_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = scope_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))

    return slices.select(
        *scope,
        SLICE_COLUMN,
        (sum_preceding("_size") + 1 - F.col("_first_serial")).alias(
            "_serial_to_position"
        ),
        *(sum_preceding(name).alias(f"_carry_{name}") for name in measures),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )


def _with_precision_headroom(data_type: DataType) -> DataType:
    """Cap decimal precision at 37 digits, since adding two 38-digit decimals would lose a digit of scale."""
    if isinstance(data_type, DecimalType):
        return DecimalType(min(data_type.precision, 37), data_type.scale)
    return data_type
