"""Lookup joins that handle skewed join keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.scale.sizes import (
    fits_broadcast,
    fits_one_task,
    fits_tasks,
    shuffle_partitions,
    estimate_task_count,
)
from marginmill.storage.scratch import checkpoint

# Fraction of rows sampled to detect hot keys. It affects only the partitioning, never the result.
_PROFILE_SAMPLE_FRACTION = 0.01


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``table``, which has one or a few rows per key, to ``rows``.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and each key with
    more than one task's share of the rows (including the null key) is salted across as many tasks as it needs.

    Hot keys are detected by sampling ``rows``. If ``rows`` is expensive to compute, pass a cheaper upstream
    DataFrame as ``profile`` to sample instead.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    profile = rows if profile is None else profile
    if fits_one_task(profile):
        return rows.join(table, list(keys), "left")
    return _salted_join(rows, table, keys, _sample_key_counts(profile, keys))


def bulk_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    varied: Sequence[str],
    cluster_by: str | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` tuned for rows that are aggregated or written in the same stage as the join.

    When a shuffle is needed, larger inputs get more tasks instead of larger ones. Hot keys are salted using the
    ``varied`` columns. With ``cluster_by``, a low-cardinality column such as the month, the join's own shuffle
    places each value in only as many partitions as it fills.
    """

    def rebalance(joined: DataFrame) -> DataFrame:
        return joined.hint("rebalance", cluster_by) if cluster_by else joined

    if fits_broadcast(table) or fits_one_task(rows):
        return rebalance(lookup_join(rows, table, keys))
    cluster_col = F.col(cluster_by) if cluster_by else F.lit(0)
    counts = _sample_key_counts(
        rows.withColumn("_cluster", cluster_col), keys, "_cluster"
    )
    # Collects only one row per distinct value of the cluster column.
    cluster_sizes = (
        counts.groupBy("_cluster")
        .sum("count")
        .orderBy(F.asc_nulls_last("_cluster"))
        .collect()
    )
    num_tasks = estimate_task_count(
        rows, sum(size for _, size in cluster_sizes) / _PROFILE_SAMPLE_FRACTION
    )
    task_ranges = list(_allocate_task_ranges(cluster_sizes, num_tasks))
    num_replicas = 1 if cluster_by in keys else len(task_ranges)
    too_few_tasks = num_tasks <= (
        1 if cluster_by else rows.sparkSession.sparkContext.defaultParallelism
    )
    if too_few_tasks or not fits_tasks(table, num_tasks / num_replicas):
        return rebalance(_salted_join(rows, table, keys, counts))

    upper_bounds, first_tasks, task_counts = map(list, zip(*task_ranges))

    def get_range_id(value: Column) -> Column:
        cases = (F.when(value <= bound, i) for i, bound in enumerate(upper_bounds[:-1]))
        return F.coalesce(*cases, F.lit(len(task_ranges) - 1))

    def repartition_by_task(df: DataFrame) -> DataFrame:
        first_task, task_count = (
            F.lit(values)[F.col("_band")] for values in (first_tasks, task_counts)
        )
        # Add the salt instead of hashing it, so the salts of a hot key do not collide in one partition.
        task_id = first_task + F.pmod(
            F.hash(*keys).cast("long") + F.col("_salt"), task_count
        ).cast("int")
        return (
            df.withColumn("_task", task_id)
            .drop("_band")
            .repartitionById(num_tasks, "_task")
        )

    table_range_ids = (
        get_range_id(cluster_col)
        if num_replicas == 1
        else F.explode(F.lit(list(range(num_replicas))))
    )
    salted, replicated = _add_salt(
        rows.withColumn("_band", get_range_id(cluster_col)),
        table.withColumn("_band", table_range_ids),
        F.xxhash64(F.xxhash64(*keys), "_band"),
        _hot_key_fanouts(
            counts.withColumn(
                "_key_hash", F.xxhash64("_key_hash", get_range_id(F.col("_cluster")))
            ),
            num_tasks,
        ),
        varied,
    )
    return (
        repartition_by_task(salted)
        .join(repartition_by_task(replicated), [*keys, "_salt", "_task"], "left")
        .drop("_salt", "_task")
    )


def _allocate_task_ranges(
    sizes: Sequence[tuple[object, int]], num_tasks: int
) -> Iterator[tuple[object, int, int]]:
    """Allocate tasks to ranges of sorted values by size, yielding each range's last value, first task and task count."""
    total_size = sum(size for _, size in sizes)
    cumulative_size = 0
    start = 0
    for value, size in sizes:
        cumulative_size += size
        if (end := round(cumulative_size * num_tasks / total_size)) > start:
            yield value, start, end - start
            start = end


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], counts: DataFrame
) -> DataFrame:
    salted, replicated = _add_salt(
        rows,
        table,
        F.xxhash64(*keys),
        _hot_key_fanouts(counts, shuffle_partitions(rows)),
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def _add_salt(
    rows: DataFrame,
    table: DataFrame,
    key_hash: Column,
    fanouts: DataFrame,
    varied: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to ``rows`` and replicate each ``table`` row for every possible salt of its key."""

    def with_fanout(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(fanouts), key_hash == F.col("_key_hash"), "left")
        return joined.drop("_key_hash").fillna({"_fan_out": 1})

    # The partition ID spreads even identical rows, and unlike a random salt it is stable across retries.
    seed = F.spark_partition_id() + (F.hash(*varied).cast("long") if varied else 0)
    salted = with_fanout(rows).withColumn("_salt", F.pmod(seed, "_fan_out").cast("int"))
    replicated = with_fanout(table).withColumn(
        "_salt", F.expr("explode(sequence(0, _fan_out - 1))")
    )
    return salted.drop("_fan_out"), replicated.drop("_fan_out")


def _sample_key_counts(
    rows: DataFrame, keys: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count sampled rows per ``_key_hash``. The result is checkpointed so both join sides see the same counts."""
    sample = rows.select(*keys, *group_cols).sample(_PROFILE_SAMPLE_FRACTION, seed=0)
    return checkpoint(
        sample.groupBy(F.xxhash64(*keys).alias("_key_hash"), *group_cols).count()
    )


def _hot_key_fanouts(counts: DataFrame, num_tasks: int) -> DataFrame:
    """Compute the number of tasks that each hot key needs.

    A hot key holds more than one task's share of the sample, so the result has fewer than ``num_tasks`` rows.
    """
    fanout = F.ceil(
        F.col("size") * num_tasks / counts.agg(F.sum("count")).scalar()
    ).cast("int")
    key_sizes = counts.groupBy("_key_hash").agg(F.sum("count").alias("size"))
    return key_sizes.select("_key_hash", fanout.alias("_fan_out")).filter(
        "_fan_out > 1"
    )
