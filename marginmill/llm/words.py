"""Vectorised 64-bit hashing of words, sliding word windows and shingle sets for batches of texts.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return. These delimiters are all
ASCII, so the UTF-8 bytes can be tokenized without decoding. A null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marginmill.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64((np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * _GOLDEN)


class Words:
    """Word boundaries for a batch of texts. Text ``n`` has word indices in the range ``[first[n], first[n + 1])``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        data, self.text_offsets = flatten_bytes(texts)
        self.data = data + (data - ord("A") < 26) * np.uint8(32) if fold_case else data
        in_word = (data != ord(" ")) & (data - ord("\t") > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word > continues_word[:-1])
        self.ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word in 8-byte blocks. Different seeds give independent hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        salt = random_numbers(1, seed)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + mix64(remaining.view(np.uint64) + salt)
            )

        sizes = self.ends - self.starts
        result = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
        np.add.at(
            result,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        )
        return result

    def windows(self, width: int, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Hash each text's first ``counts`` sliding windows of ``width`` words, truncated at the end of the text."""
        offsets = self.first[:-1] + width * np.arange(len(counts))
        size = len(self.starts) + width * len(counts)
        padded = np.zeros(size + width, np.uint64)
        padded[concat_ranges(offsets, self.counts)] = self.hashes(seed)
        base = random_numbers(2, seed)[1] | np.uint64(1)
        result = np.zeros(size, np.uint64)
        for shift in range(width):
            result *= base
            result += padded[shift : shift + size]
        return mix64(result[concat_ranges(offsets, counts)])


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets.

    A shingle is ``width`` consecutive words with A-Z lowercased. A shorter text produces one shingle, and a text
    without words produces none.
    """
    words = Words(texts, fold_case=True)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = words.windows(width, counts)
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]
