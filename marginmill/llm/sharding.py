"""Stable shard assignment by weighted rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair gets an exponentially distributed score with the shard's weight as the rate, and the key goes
to the lowest-scoring shard (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005). Scores are independent
across shards, so adding, removing or reweighting a shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.scale.ordering import with_running_totals

_FRACTION_BITS = 52


def shard_of(key: Column | str, weights: int | Sequence[float]) -> Column:
    """Return a key's zero-based shard. ``weights`` is either a number of equal shards or one weight per shard.

    Shards receive keys in proportion to their weight, and a weight of 0 disables a shard. Keys are hashed as strings,
    so widening the key type does not change assignments. A null key is assigned a shard like any other key.
    """
    weights = [1.0] * weights if isinstance(weights, int) else list(map(float, weights))
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )

    def score_shard(key_hash: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - _FRACTION_BITS)
        score = F.try_divide(
            -F.log((bits + 0.5) / 2**_FRACTION_BITS), F.lit(weights)[shard]
        )
        return F.struct(
            F.coalesce(score, F.lit(math.inf)).alias("time"), shard.alias("shard")
        )

    key = F.col(key) if isinstance(key, str) else key
    return F.array_min(
        F.transform(
            F.array_repeat(F.xxhash64(key.cast("string")), len(weights)), score_shard
        )
    ).shard


def assign_shards(
    df: DataFrame, weights: int | Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudorandom order. They are numbered in
    slices, so no task processes a whole shard.

    - Assignment depends only on the key, so null, empty or long values in other columns have no effect.
    - Rows with the same key, including null, share a shard and get consecutive slots.
    - Other columns are preserved; existing ``shard`` and ``slot`` are replaced. Empty input gives empty output.
    """
    keyed_df = df.select(
        shard_of(key_col, weights).alias("shard"),
        F.xxhash64(F.col(key_col).cast("string")).alias("key_hash"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    )
    # Also order by source partition so that a hot key can span multiple slices.
    numbered_df = with_running_totals(
        keyed_df, ["shard"], ["key_hash", "origin"], few_scopes=True
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("row_pos") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, path: str, weights: int | Sequence[float], key_col: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet dataset partitioned by shard."""
    assign_shards(df, weights, key_col).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
