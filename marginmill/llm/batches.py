"""Utilities for running NumPy code over Arrow batches of text with bounded memory."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from marginmill.scale.sizes import saturates_cluster, input_bytes, shuffle_partitions

T = TypeVar("T")

# Target size of a text chunk, small enough for the arrays of one step to stay in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty rows are bounded too.
ROW_BYTES = 64


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices with about ``chunk_bytes`` of text each. A text is never split."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_array_chunks(count: int) -> Iterator[slice]:
    """Iterate over slices that split an array of ``count`` 64-bit values into chunks of ``CHUNK_BYTES``."""
    step = CHUNK_BYTES // 8
    return (slice(start, start + step) for start in range(0, count, step))


def released(result: T) -> T:
    """Release unused memory to the operating system and return ``result`` unchanged.

    Python workers are reused across tasks. Arrow's memory pool and the system allocator used by NumPy would otherwise
    each retain memory freed by earlier steps.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    return result


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to one chunk of texts at a time. Invalid UTF-8 becomes U+FFFD."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return released(
            pa.concat_arrays(
                [kernel(texts[rows]) for rows in iter_text_chunks(texts, chunk_bytes)]
            )
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter or field using its result.
    text_udf = F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()
    return lambda text: text_udf(F.make_valid_utf8(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def repartition_small_input(docs: DataFrame, text_col: str) -> DataFrame:
    """Repartition an input whose scan is too small to saturate the cluster. Larger inputs are returned unchanged."""
    n_partitions = min(
        input_bytes(docs) // CHUNK_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        docs
        if n_partitions < 2 or saturates_cluster(docs)
        else docs.repartition(n_partitions, text_col)
    )


def group_by_block(df: DataFrame, n_blocks: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so Spark does not coalesce small but compute-heavy partitions.

    Uses as many partitions as blocks, capped at the larger of 1,000 and the session's shuffle partition count. Each
    task processes its blocks sequentially.
    """
    return df.repartition(
        min(n_blocks, max(shuffle_partitions(df), 1000)), *keys
    ).groupBy(*keys)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive element offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
