"""MinHash and min-max signatures of word shingles. A signature is a byte string of big-endian 32-bit values."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marginmill.llm.batches import to_binary_array
from marginmill.llm.words import random_numbers, shingle_sets

VALUE_BYTES = 4
SIGNATURE_SCHEMA = "n_shingles long, digest binary, signature binary"


@dataclass(frozen=True)
class MinHasher:
    """Computes the minimum shingle hash per permutation, plus the maximum if ``both_ends`` is set.

    Two sets share a minimum (or maximum) with probability equal to their Jaccard similarity. Min-max hashing (Ji, Li,
    Yan, Tian and Zhang, 2013) therefore gets two unbiased estimates per permutation. They are negatively correlated,
    so their mean has lower variance than that of two minima.
    """

    permutations: int
    shingle_words: int = 5
    both_ends: bool = False

    @property
    def length(self) -> int:
        return self.permutations * (2 if self.both_ends else 1)

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set.

        All minima precede all maxima, so no LSH band contains both extremes of one permutation. The signature of
        an empty set has every bit set.
        """
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        signatures = np.full((len(texts), self.length), 0xFFFFFFFF, ">u4")
        signatures[sizes > 0] = self._extremes(
            (shingles >> 32).astype(np.uint32), offsets[:-1][sizes > 0]
        ).T
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in zip(offsets, offsets[1:])
        ]
        packed = to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * self.length
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests, pa.binary()), packed],
            ["n_shingles", "digest", "signature"],
        )

    def _extremes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        # Multiply-add universal hashing: with an odd multiplier, x -> a * x + b permutes the 32-bit integers.
        random_bits = random_numbers(self.permutations, seed=7)
        multipliers = random_bits.astype(np.uint32) | 1
        addends = (random_bits >> 32).astype(np.uint32)
        extremes = np.empty((self.length, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for i in range(self.permutations):
            np.multiply(shingles, multipliers[i], out=permuted)
            permuted += addends[i]
            extremes[i] = np.minimum.reduceat(permuted, starts)
            if self.both_ends:
                extremes[self.permutations + i] = np.maximum.reduceat(permuted, starts)
        return extremes
