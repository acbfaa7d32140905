"""Tests for peak and retained memory usage in Python workers."""

from __future__ import annotations

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from marginmill.llm.gaps import delta_encode_runs, delta_decode_runs
from marginmill.llm.repeats import _find_duplicate_windows, _WindowDeduplicator
from tests.llm.corpus import random_text

# Frees 100 MB of heap below a live array, then prints how many MB ``released`` returns to the OS.
MEMORY_RELEASE_SCRIPT = """
import os
import numpy as np
from marginmill.llm.batches import released

def resident():
    with open("/proc/self/statm") as pages:
        return int(pages.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

kept = [np.ones(12_500) for _ in range(1_000)][-1]
before = resident()
assert released(kept) is kept
print(before - resident())
"""


def test_deduplicating_repetitive_block_has_bounded_peak_memory():
    # Each synthetic text appears twice, with a unique word appended to the second copy.
    originals = [random_text(i, 500, vocabulary=10**4) for i in range(1_000)]
    texts = [*originals, *(f"{text} end{i}" for i, text in enumerate(originals))]
    ids = np.arange(len(texts))
    input_size = sum(map(len, texts))
    block = pa.table({"block": ids * 0, "id": ids, "text": texts, "row": ids})
    deduplicator = _WindowDeduplicator(20, shards=1, sketch_width=input_size)
    tracemalloc.start()
    try:
        duplicates = _find_duplicate_windows(
            deduplicator.candidates(
                block, deduplicator.merge(deduplicator.sketch(block))
            )
        )
        deduplicated = deduplicator.cut(block, duplicates)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert deduplicated["text"].to_pylist() == [
        *originals,
        *(f"end{i}" for i in range(1_000)),
    ]
    assert peak_bytes < 15 * input_size


def test_delta_encoding_round_trips_long_runs():
    offsets = np.array([0, 0, 7, 1 << 17, 1 << 17, 300_001, 400_000])
    values = np.concatenate(
        [np.arange(run_length) ** 2 + run_length for run_length in np.diff(offsets)]
    )
    decoded_values, decoded_offsets = delta_decode_runs(
        delta_encode_runs(values, offsets)
    )
    assert np.array_equal(decoded_values, values) and np.array_equal(
        decoded_offsets, offsets
    )


def test_freed_memory_is_released_to_os():
    released_mb = subprocess.check_output(
        [sys.executable, "-c", MEMORY_RELEASE_SCRIPT],
        cwd=Path(__file__).parents[2],
        timeout=120,
    )
    assert int(released_mb) > 50
