"""Passage-level deduplication across a corpus, with a count-min sketch as a prefilter.

Documents are partitioned into blocks once, and every pass reuses that shuffle:

1. Each block counts its word windows in a count-min sketch (Cormode and Muthukrishnan, 2005). The sketch width
   equals the corpus size, so it is never fully materialized: a block emits only its nonzero counters, and one task
   sums each shard of counters. That task reports to each block which of its counters exceed one.
2. The sketch never underestimates, so only windows whose counters all exceed one can be duplicates. Each block emits
   the first occurrence of each candidate, and these are grouped by fingerprint to find the first in the corpus.
3. Each block removes the later occurrences from its texts.

A block emits a window at most twice regardless of its frequency, and no window is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marginmill.llm.batches import (
    CHUNK_BYTES,
    ROW_BYTES,
    to_binary_array,
    iter_text_chunks,
    flatten_bytes,
    group_by_block,
    sizes_to_offsets,
    released,
    run_start_mask,
    iter_array_chunks,
)
from marginmill.llm.gaps import delta_encode_runs, delta_decode_runs
from marginmill.llm.words import Words, mix64
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage

# Every block emits one row per shard. Within these bounds, the block size grows so each row covers this much text.
_SMALLEST_BLOCK = 6 << 20
_LARGEST_BLOCK = 64 << 20
_BYTES_PER_ROW = 512
# Maximum fraction of a block that duplicates of one row may fill before they are salted across all blocks.
_HOT_KEY_FRACTION = 0.25
# With one counter per byte of text in each row, two rows keep the false positive rate under 2%.
_SKETCH_ROWS = 2
# Counters are only tested for exceeding one, so they can saturate at this value.
_MAX_COUNTER_VALUE = 2

_COUNTERS_SCHEMA = "block long, shard long, counters binary"
_CANDIDATES_SCHEMA = "block long, shard long, high binary, low binary, ids binary, windows binary, known binary"
_DUPLICATE_WINDOWS_SCHEMA = "block long, windows binary"


def remove_repeats(
    docs: DataFrame,
    window_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove the words of every window that occurs earlier in the corpus, and add ``n_words`` and ``n_removed``.

    A window is ``window_words`` consecutive words, compared by 128-bit fingerprint without normalization. Occurrences
    are ordered by id, which must be an integer, then by position in the text. Duplicates are detected on the original
    input. Each word is removed with its trailing whitespace; all other text is unchanged.

    - Null texts, empty texts and texts shorter than a window are unchanged. Long texts are not truncated.
    - Null ids sort last. Rows that share an id are ordered arbitrarily, so one copy of a duplicated row keeps its
      words, no matter how many copies exist.
    - Other columns are preserved; existing ``n_words`` and ``n_removed`` are replaced. Empty input gives empty output.

    A task needs up to 15 times ``block_bytes`` of memory. The default block size is 6 MB for up to 80 GB of text
    and grows to 64 MB at 9 TB. Beyond that, larger blocks reduce shuffle volume if executor memory allows.
    """
    spark = docs.sparkSession
    keyed_df = docs.select(
        F.xxhash64(id_col, text_col).alias("key"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col(text_col).alias("text"),
        F.struct("*").withField(text_col, F.lit("")).alias("row"),
    )
    n_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    key_sizes_df = keyed_df.groupBy("key").agg(
        n_bytes.alias("n_bytes"), F.when(F.count("*") > 1, n_bytes).alias("copied")
    )
    total_bytes, max_dup_bytes = key_sizes_df.selectExpr(
        "coalesce(sum(n_bytes), 1)", "coalesce(max(copied), 0)"
    ).first()
    block_bytes = block_bytes or min(
        max(math.isqrt(total_bytes * _BYTES_PER_ROW), _SMALLEST_BLOCK), _LARGEST_BLOCK
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(total_bytes // CHUNK_BYTES, spark.sparkContext.defaultParallelism),
    )
    deduper = _WindowDeduplicator(
        window_words, shards=n_blocks, sketch_width=total_bytes
    )

    if max_dup_bytes > (hot_key_threshold := _HOT_KEY_FRACTION * block_bytes):
        keyed_df = _salt_hot_keys(
            keyed_df, key_sizes_df.where(F.col("copied") > hot_key_threshold)
        )
    bucketed_df = keyed_df.select(
        F.pmod("key", F.lit(n_blocks)).alias("block"), "id", "text", "row"
    )
    blocks = group_by_block(bucketed_df, n_blocks, "block")
    sketches_df = blocks.applyInArrow(
        lambda block: released(deduper.sketch(block)), _COUNTERS_SCHEMA
    )
    repeated_counters_df = group_by_block(sketches_df, n_blocks, "shard").applyInArrow(
        lambda shard: released(deduper.merge(shard)), _COUNTERS_SCHEMA
    )
    candidates_df = blocks.cogroup(
        group_by_block(repeated_counters_df, n_blocks, "block")
    ).applyInArrow(
        lambda block, counters: released(deduper.candidates(block, counters)),
        _CANDIDATES_SCHEMA,
    )
    duplicates_df = group_by_block(candidates_df, n_blocks, "shard").applyInArrow(
        lambda shard: released(_find_duplicate_windows(shard)),
        _DUPLICATE_WINDOWS_SCHEMA,
    )

    schema = bucketed_df.selectExpr(
        "row", "text", "0L AS n_words", "0L AS n_removed"
    ).schema
    # Timestamps arrive tagged with the session time zone but must be returned tagged as UTC.
    arrow_schema = to_arrow_schema(schema)
    deduped_df = blocks.cogroup(
        group_by_block(duplicates_df, n_blocks, "block")
    ).applyInArrow(
        lambda block, windows: released(deduper.cut(block, windows).cast(arrow_schema)),
        schema,
    )
    row = (
        deduped_df.row.withField(text_col, deduped_df.text)
        .withField("n_words", deduped_df.n_words)
        .withField("n_removed", deduped_df.n_removed)
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def _salt_hot_keys(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Assign a new ``key`` to each row whose key is in ``hot_keys_df``."""
    flagged_df = lookup_join(df, stage(hot_keys_df.select("key", "copied")), ["key"])
    # Identical rows differ only by position. Stage the salted keys so they are stable across passes and retries.
    salted_df = stage(
        flagged_df.where("copied IS NOT NULL").withColumn(
            "key", F.xxhash64(F.monotonically_increasing_id())
        )
    )
    return flagged_df.where("copied IS NULL").unionByName(salted_df).drop("copied")


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Executor-side deduplication steps. A window is identified by its index within its sorted block.

    Only a few arrays span a whole block. All others are allocated one chunk at a time.
    """

    window_words: int
    shards: int
    sketch_width: int

    @property
    def shard_width(self) -> int:
        return math.ceil(_SKETCH_ROWS * self.sketch_width / self.shards)

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sketch by shard, listing each counter index once per increment until it saturates."""
        counters = self._counters(self._windows(block["text"])[0]).ravel()
        counters.sort()
        keep_mask = np.ones(len(counters), bool)
        keep_mask[_MAX_COUNTER_VALUE:] = (
            counters[_MAX_COUNTER_VALUE:] != counters[:-_MAX_COUNTER_VALUE]
        )
        counters = counters[keep_mask]
        offsets = np.searchsorted(
            counters, np.arange(self.shards + 1) * self.shard_width
        )
        shards = np.flatnonzero(np.diff(offsets))
        counters %= self.shard_width
        return _build_shard_table(
            block,
            shards,
            counters=delta_encode_runs(
                counters, np.append(offsets[shards], len(counters))
            ),
        )

    def merge(self, shard: pa.Table) -> pa.Table:
        """Sum one shard across all sketches and return each block's counters whose total exceeds one."""
        counters, offsets = delta_decode_runs(shard["counters"])
        sums = np.zeros(self.shard_width, np.uint8)
        for chunk in iter_array_chunks(len(counters)):
            indices, counts = np.unique(counters[chunk], return_counts=True)
            sums[indices] = np.minimum(sums[indices] + counts, _MAX_COUNTER_VALUE)
        is_repeated = sums[counters] > 1
        offsets = np.searchsorted(np.flatnonzero(is_repeated), offsets)
        encoded = delta_encode_runs(counters[is_repeated], offsets)
        return shard.select(["block", "shard"]).append_column("counters", encoded)

    def candidates(self, block: pa.Table, repeated_counters: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each candidate duplicate window, grouped by shard.

        Later occurrences in the block are confirmed duplicates and go in the ``known`` column of the first row.
        """
        block = _sort_block(block)
        high, counts = self._windows(block["text"])
        windows = self._passing(high, repeated_counters)
        high = high[windows]
        low = self._windows(block["text"], seed=1)[0][windows]

        order = np.lexsort((low, high))
        is_first = np.zeros(len(windows), bool)
        is_first[order] = run_start_mask(high[order], low[order])
        # The upper half of the second hash selects the shard, so only the lower half is shuffled. Shard order is
        # rotated by block id to spread the known duplicates across shards.
        block_id = block["block"][0].as_py()
        rotated_shards = ((low >> 32).astype(np.int64) - block_id) % self.shards
        first_idx = np.flatnonzero(is_first)[
            np.argsort(rotated_shards[is_first], kind="stable")
        ]
        rotated_shards, offsets = _run_values_and_offsets(rotated_shards[first_idx])
        known_duplicates = windows[~is_first]
        return _build_shard_table(
            block,
            (rotated_shards + block_id) % self.shards,
            high=to_binary_array(high[first_idx], offsets),
            low=to_binary_array(low[first_idx].astype(np.uint32), offsets),
            ids=to_binary_array(
                np.repeat(block["id"].to_numpy(), counts)[windows[first_idx]], offsets
            ),
            windows=delta_encode_runs(windows[first_idx], offsets),
            known=delta_encode_runs(
                known_duplicates, np.where(offsets > 0, len(known_duplicates), 0)
            ),
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _sort_block(block)
        windows = delta_decode_runs(duplicates["windows"])[0]
        windows.sort()
        tables, start = [], 0
        for chunk in iter_text_chunks(block["text"]):
            words = Words(block["text"][chunk])
            end = start + self._window_counts(words).sum()
            window_slice = slice(*np.searchsorted(windows, [start, end]))
            tables.append(
                self._without(block[chunk], words, windows[window_slice] - start)
            )
            start = end
        return pa.concat_tables(tables)

    def _passing(self, hashes: np.ndarray, repeated_counters: pa.Table) -> np.ndarray:
        """Return the indices of the windows whose counters are all in ``repeated_counters``."""
        repeated_counters = repeated_counters.sort_by("shard")
        counters, offsets = delta_decode_runs(repeated_counters["counters"])
        counters += np.repeat(
            repeated_counters["shard"].to_numpy() * self.shard_width, np.diff(offsets)
        )
        is_candidate = np.full(len(hashes), len(counters) > 0)
        for chunk in iter_array_chunks(len(hashes)):
            for probes in self._counters(hashes[chunk]):
                idx = np.flatnonzero(is_candidate[chunk])
                # Probe in ascending order for CPU cache locality.
                idx = idx[np.argsort(probes[idx])]
                is_candidate[chunk][idx] = (
                    counters.take(np.searchsorted(counters, probes[idx]), mode="clip")
                    == probes[idx]
                )
        return np.flatnonzero(is_candidate)

    def _without(self, block: pa.Table, words: Words, windows: np.ndarray) -> pa.Table:
        """Remove the words covered by ``windows`` from a block slice. Window indices are relative to the slice."""
        window_offsets = sizes_to_offsets(self._window_counts(words))
        doc_idx = np.searchsorted(window_offsets, windows, side="right") - 1
        starts = windows - window_offsets[doc_idx] + words.first[doc_idx]
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window_words] -= 1
        removed_idx = np.flatnonzero(np.cumsum(coverage_deltas))

        # A word's span ends at the next word or at the end of its text, whichever comes first.
        n_removed = np.diff(np.searchsorted(removed_idx, words.first))
        span_starts = words.starts[removed_idx]
        next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
        span_ends = np.minimum(
            next_word_starts, np.repeat(words.text_offsets[1:], n_removed)
        )
        bounds = np.concatenate(
            [[0], np.column_stack([span_starts, span_ends]).ravel(), [len(words.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        offsets = (
            words.text_offsets
            - sizes_to_offsets(span_ends - span_starts)[sizes_to_offsets(n_removed)]
        )
        texts = pc.if_else(
            block["text"].is_valid(),
            to_binary_array(words.data[keep_mask], offsets).view(pa.string()),
            None,
        )
        return pa.table(
            {
                "row": block["row"],
                "text": texts,
                "n_words": words.counts,
                "n_removed": n_removed,
            }
        )

    def _window_counts(self, words: Words) -> np.ndarray:
        return np.maximum(words.counts - self.window_words + 1, 0)

    def _windows(
        self, texts: pa.ChunkedArray, seed: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all window hashes and the number of windows per text."""
        hashes, counts = [], []
        for chunk in iter_text_chunks(texts):
            words = Words(texts[chunk])
            counts.append(self._window_counts(words))
            hashes.append(words.windows(self.window_words, counts[-1], seed))
        return np.concatenate(hashes), np.concatenate(counts)

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's counter in every sketch row, as an index into the flattened sketch."""
        counters = np.empty((_SKETCH_ROWS, len(hashes)), np.int64)
        for chunk in iter_array_chunks(len(hashes)):
            for row in range(_SKETCH_ROWS):
                counters[row, chunk] = (
                    mix64(hashes[chunk] + row) % self.sketch_width
                    + row * self.sketch_width
                )
        return counters


def _find_duplicate_windows(shard: pa.Table) -> pa.Table:
    """Group one shard's windows by fingerprint and return all but each group's first occurrence, keyed by block."""
    dtypes = {"high": np.uint64, "low": np.uint32, "ids": np.int64}
    high, low, ids = (
        flatten_bytes(shard[name])[0].view(dtype) for name, dtype in dtypes.items()
    )
    windows, offsets = delta_decode_runs(shard["windows"])
    order = np.lexsort(
        (np.repeat(shard["block"].to_numpy(), np.diff(offsets)), ids, low, high)
    )
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[order] = ~run_start_mask(high[order], low[order])
    cross_block = pa.table(
        {
            "block": shard["block"],
            "windows": delta_encode_runs(
                windows[is_duplicate], sizes_to_offsets(is_duplicate)[offsets]
            ),
        }
    )
    duplicates = pa.concat_tables(
        [cross_block, pa.table({"block": shard["block"], "windows": shard["known"]})]
    )
    return duplicates.filter(pc.greater(pc.binary_length(duplicates["windows"]), 0))


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _run_values_and_offsets(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.append(starts, len(sorted_values))


def _build_shard_table(
    block: pa.Table, shards: np.ndarray, **payload: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "block": np.full(len(shards), block["block"][0].as_py()),
            "shard": shards,
            **payload,
        }
    )
