"""Delta encoding of sorted integer runs as LEB128 varints (seven bits per byte)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marginmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    iter_array_chunks,
)


def delta_encode_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run between consecutive offsets as a byte string. Runs must be non-decreasing and non-negative."""
    is_run_start = np.zeros(len(values) + 1, bool)
    is_run_start[offsets] = True
    buffers = [np.empty(0, np.uint8)]
    byte_offsets = np.zeros(len(offsets), np.int64)
    for chunk in iter_array_chunks(len(values)):
        deltas = np.diff(
            values[chunk], prepend=values[chunk.start - 1] if chunk.start else 0
        )
        encoded, varint_offsets = _encode_varints(
            np.where(is_run_start[:-1][chunk], values[chunk], deltas)
        )
        buffers.append(encoded)
        byte_offsets += varint_offsets[np.clip(offsets - chunk.start, 0, len(deltas))]
    return to_binary_array(np.concatenate(buffers), byte_offsets)


def delta_decode_runs(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`delta_encode_runs` back into values and offsets."""
    data, byte_offsets = flatten_bytes(encoded)
    prefix_sums = np.zeros(np.count_nonzero(data < 0x80) + 1, np.int64)
    values = prefix_sums[1:]
    offsets = np.zeros(len(byte_offsets), np.int64)
    count, prev_end = 0, -1
    for chunk in iter_array_chunks(len(data)):
        ends = np.flatnonzero(data[chunk] < 0x80) + chunk.start
        values[count : count + len(ends)] = (
            _decode_varints(data, ends, np.diff(ends, prepend=prev_end)).cumsum()
            + prefix_sums[count]
        )
        offsets += np.searchsorted(ends, byte_offsets)
        count = count + len(ends)
        prev_end = ends.max(initial=prev_end)
    run_bases = prefix_sums[offsets[:-1]]
    for chunk in iter_array_chunks(count):
        values[chunk] -= np.repeat(
            run_bases, np.diff(np.clip(offsets, chunk.start, chunk.stop))
        )
    return values, offsets


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as varints and return the concatenated bytes and per-value offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(0x80)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def _decode_varints(
    data: np.ndarray, ends: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Decode varints given the indices of their last bytes (``ends``) and their byte lengths (``sizes``)."""
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 0x7F
        )
    return values
