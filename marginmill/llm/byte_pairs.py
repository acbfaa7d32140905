"""Vectorized byte-pair encoding (BPE) that produces the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from marginmill.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges
from marginmill.llm.pretokens import PreTokenizer, UnsupportedTokenizerError

# Larger chunks have a higher share of duplicate pre-tokens, which only need to be merged once.
TOKENIZER_CHUNK_BYTES = 4 << 20
# Vectorized merging is quadratic in length, so longer pre-tokens use the library's heap-based implementation.
_MAX_VECTORIZED_LENGTH = 32


class BytePairTokenizer:
    """Byte-level BPE tokenizer built from the contents of a ``tokenizer.json``. Rejects other tokenizer types."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise UnsupportedTokenizerError("the tokenizer is not a plain BPE model")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self.splitter = PreTokenizer(config, self._library)
        self._word_end = model["end_of_word_suffix"] or ""

        # Printable bytes map to themselves; the rest map to characters starting at U+0100.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        placeholders = (char for char in alphabet if ord(char) > 0xFF)
        self._letters = [
            chr(byte) if chr(byte) in alphabet else next(placeholders)
            for byte in range(256)
        ]
        vocab = model["vocab"]
        if not all(
            char in vocab and char + self._word_end in vocab for char in self._letters
        ):
            raise UnsupportedTokenizerError("the vocabulary lacks some single bytes")
        self._byte_ids = np.array([vocab[char] for char in self._letters], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + self._word_end] for char in self._letters], np.int32
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def vocabulary(self) -> pa.Array:
        """Return the bytes of every token that can end a pre-token."""
        char_to_byte = {char: byte for byte, char in enumerate(self._letters)}
        tokens = (
            token
            for token in self._library.get_vocab(False)
            if token.endswith(self._word_end)
        )
        stripped = (token.removesuffix(self._word_end) for token in tokens)
        return pa.array(
            [
                bytes(map(char_to_byte.get, token))
                for token in stripped
                if token and set(token) <= char_to_byte.keys()
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        pretokens, offsets, special_ids = self.splitter.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        indices = dict_encoded.indices.to_numpy().copy()
        special_idx = np.flatnonzero(special_ids >= 0)
        indices[special_idx] = len(dict_encoded.dictionary) + np.arange(
            len(special_idx)
        )
        special_id_lists = pa.LargeListArray.from_arrays(
            np.arange(len(special_idx) + 1), special_ids[special_idx]
        )
        ids = pa.concat_arrays(
            [self.merge(dict_encoded.dictionary), special_id_lists]
        ).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def merge(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Apply BPE merges and return the token ids of each pre-token.

        Pre-tokens with the same number of remaining symbols are processed as one matrix. Each row merges its
        best-ranked pair and is then batched with the pre-tokens that started out one symbol shorter.
        """
        data, offsets = flatten_bytes(pretokens)
        sizes = np.diff(offsets)
        ids, counts = self._byte_ids[data], sizes.copy()
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]

        rows = np.empty(0, np.int64)
        symbols = np.empty((0, _MAX_VECTORIZED_LENGTH), np.int64)
        for size in range(_MAX_VECTORIZED_LENGTH, 1, -1):
            new_rows = np.flatnonzero(sizes == size)
            columns = np.arange(size)
            rows = np.concatenate([rows, new_rows])
            symbols = np.concatenate([symbols, ids[offsets[new_rows, None] + columns]])
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self._ranks.get_indexer(
                (symbols[:, :-1] << 32 | symbols[:, 1:]).ravel()
            ).reshape(-1, size - 1)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = best_ranks < 0
            ids[offsets[rows[done], None] + columns], counts[rows[done]] = (
                symbols[done],
                size,
            )
            rows = rows[~done]
            symbols = symbols[~done]
            merge_pos = merge_pos[~done]
            best_ranks = best_ranks[~done]
            symbols = np.where(
                columns[:-1] < merge_pos[:, None], symbols[:, :-1], symbols[:, 1:]
            )
            symbols[np.arange(len(merge_pos)), merge_pos] = self._merged_ids[best_ranks]
        ids[offsets[rows]], counts[rows] = symbols[:, 0], 1

        for row in np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH):
            byte_level_text = (
                pretokens[row].as_py().decode("latin-1").translate(self._letters)
            )
            merged = [
                token.id for token in self._library.model.tokenize(byte_level_text)
            ]
            ids[offsets[row] : offsets[row] + len(merged)], counts[row] = merged, len(
                merged
            )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), ids[concat_ranges(offsets[:-1], counts)]
        )


class LibraryTokenizer:
    """Fallback for any ``tokenizers`` tokenizer. Same ``encode`` API as :class:`BytePairTokenizer`, but much slower."""

    def __init__(self, tokenizer_json: bytes):
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._library.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), sizes_to_offsets(
            list(map(len, ids))
        )


def load_tokenizer(tokenizer_json: bytes) -> BytePairTokenizer | LibraryTokenizer:
    """Load the vectorized BPE tokenizer if it supports this config, otherwise fall back to the library."""
    try:
        return BytePairTokenizer(tokenizer_json)
    except UnsupportedTokenizerError:
        return LibraryTokenizer(tokenizer_json)
