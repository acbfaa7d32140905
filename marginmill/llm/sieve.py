"""A size-bounded Bloom filter that prunes non-matching rows before a shuffle join.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for a key fall in one 64-bit word. Spark
can therefore build it as a table by aggregation and probe it with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.scale.sizes import fits_broadcast
from marginmill.storage.scratch import stage

# Four keys per word at four bits per key give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (40, 46, 52, 58)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, join_key: str, max_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``table`` and rows whose key definitely is not.

    The filter has at most ``max_words`` rows. Above four keys per word the false positive rate rises, which affects
    performance but not correctness. All rows pass if ``table`` itself is small enough to broadcast.
    """
    if fits_broadcast(table):
        return df, df.limit(0)
    word_idx = F.pmod(
        F.xxhash64(join_key), F.lit(min(table.count() // _KEYS_PER_WORD + 1, max_words))
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({join_key}), {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom_df = stage(
        table.groupBy(word_idx.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.withColumn("_word", word_idx).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.filter(might_match).drop("_word", "_bits"), probed_df.filter(
        ~might_match
    ).drop("_word", "_bits")
