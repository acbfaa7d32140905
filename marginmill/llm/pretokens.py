"""Vectorized pre-tokenization: split batches of text into the spans that BPE merges never cross."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, pre_tokenizers

from marginmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)

# Contraction suffixes that both pre-tokenizers keep attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Pre-tokenizer config that attaches a space to the following word, as written in a tokenizer file.
_KEEP_SPACES_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
# Pre-tokenizer config that drops whitespace, splits digits and operates on lowercased text.
_WORD_PATTERN = (
    "".join(f"'{suffix}|" for suffix in _CONTRACTIONS)
    + r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_DROP_SPACES_CONFIG = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _KEEP_SPACES_CONFIG | {"use_regex": False},
    ],
}
_LOWERCASE_NORMALIZER_CONFIG = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
# UTF-8 lead byte of the first combining mark. Text with only lower bytes is already in NFC, and its case mappings
# are the same in every Unicode version.
_FIRST_COMBINING_MARK_BYTE = "\N{COMBINING GRAVE ACCENT}".encode()[0]

_UNSEEN, _OTHER, _LETTER, _NUMBER, _SPACE = range(5)


class UnsupportedTokenizerError(ValueError):
    """Raised when a tokenizer file does not describe a supported byte-level BPE tokenizer."""


class PreTokenizer:
    """Splits text using one of the two common byte-level BPE pre-tokenizer configs. Other configs are rejected."""

    def __init__(self, config: dict, hf_tokenizer: Tokenizer):
        pipeline = (config["normalizer"], config["pre_tokenizer"])
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if pipeline not in (
            (None, _KEEP_SPACES_CONFIG),
            (_LOWERCASE_NORMALIZER_CONFIG, _DROP_SPACES_CONFIG),
        ):
            raise UnsupportedTokenizerError(
                "the tokenizer splits or normalises text in a way that is not supported"
            )
        if any(token[flag] for token in config["added_tokens"] for flag in flags):
            raise UnsupportedTokenizerError(
                "only added tokens that are matched as they stand are supported"
            )
        self._library = hf_tokenizer
        self._keeps_spaces = pipeline[1] == _KEEP_SPACES_CONFIG
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._kinds = np.zeros(0x110000, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-tokens as bytes, the per-text offsets, and each pre-token's special token id (-1 if none)."""
        parts = [self._special.split(text or "") for text in texts.to_pylist()]
        segments = [
            part if i % 2 else self._normalised(part)
            for text in parts
            for i, part in enumerate(text)
        ]
        ids = np.array(
            [
                self._special_ids[part] if i % 2 else -1
                for text in parts
                for i, part in enumerate(text)
            ]
        )
        data, offsets = flatten_bytes(pa.array(segments, pa.large_string()))

        char_classes = self._byte_kinds(data)
        is_start = self._starts(data, char_classes, offsets)
        special_idx = np.flatnonzero(ids >= 0)
        is_start[
            concat_ranges(offsets[special_idx] + 1, np.diff(offsets)[special_idx] - 1)
        ] = False
        char_classes[offsets[special_idx]] = _OTHER
        bounds = np.flatnonzero(is_start)
        tokens = to_binary_array(data, bounds)
        starts = bounds[:-1]
        if not self._keeps_spaces:
            keep_mask = char_classes[starts] != _SPACE
            tokens = tokens.filter(keep_mask)
            starts = starts[keep_mask]
        special_ids = np.full(len(starts), -1, np.int32)
        special_ids[np.searchsorted(starts, offsets[special_idx])] = ids[special_idx]
        return (
            tokens,
            np.searchsorted(starts, offsets[sizes_to_offsets(list(map(len, parts)))]),
            special_ids,
        )

    def _normalised(self, text: str) -> str:
        if self._keeps_spaces:
            return text
        if (
            np.frombuffer(text.encode(), np.uint8).max(initial=0)
            < _FIRST_COMBINING_MARK_BYTE
        ):
            return text.lower()
        return self._library.normalizer.normalize_str(text)

    def _starts(
        self, data: np.ndarray, char_classes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a byte mask marking the start of each pre-token or dropped whitespace run, and the end of the data."""
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = True
        is_start = is_boundary[: len(data) + 1].copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self._keeps_spaces:
            # The last whitespace character before non-whitespace is its own pre-token, unless it is a plain
            # space, which attaches to the next pre-token.
            last_spaces = np.flatnonzero(
                (char_classes == _SPACE) & (is_start > is_boundary[: len(is_start)])[1:]
            )
            is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
            while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
                last_spaces -= is_continuation
            is_start[last_spaces] = True
        else:
            digits = np.flatnonzero(char_classes == _NUMBER)
            is_start[digits] = ~_is_continuation_byte(data[digits])

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_start[apostrophes]]
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix.encode(), 1):
                matches = matches[~is_boundary[matches + lookahead]]
                matches = matches[data[matches + lookahead] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds_of(np.arange(256)).tobytes()),
            np.uint8,
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
        ]
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points, using the tokenizer's own regex engine to match its Unicode version."""
        uncached = np.unique(code_points[self._kinds[code_points] == _UNSEEN])
        if len(uncached):
            self._kinds[uncached] = _OTHER
            for char_class, pattern in (
                (_LETTER, r"\p{L}+"),
                (_NUMBER, r"\p{N}+"),
                (_SPACE, r"\s+"),
            ):
                matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
                for _, (start, end) in matcher.pre_tokenize_str(
                    "".join(map(chr, uncached))
                ):
                    self._kinds[uncached[start:end]] = char_class
        return self._kinds[code_points]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
