"""SentencePiece encoding and decoding. Encoding uses a single Viterbi pass over an Aho-Corasick automaton.

At each position, the automaton's output links list the pieces that end there, and each relaxes that position's best
score. Unigram models score a path by summing its piece scores. BPE scores are merge ranks, so their sum is
meaningless. A BPE encoding is instead the unique path on which every adjacent pair of pieces is unchanged when
re-encoded in isolation (Berglund and van der Merwe, 2023). A transition scores 0 if that holds and is disallowed
otherwise. The resulting ids match the ``sentencepiece`` library exactly.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marginmill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    repartition_small_input,
    run_start_mask,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from marginmill.llm.vocabularies import read_vocabulary

# SentencePiece's whitespace marker.
_SPACE = "▁"
# The library scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Per-worker cache limits: maximum entries in the word and piece-pair caches, and maximum bytes per cached word.
_REMEMBERED, _LONGEST_REMEMBERED = 400_000, 48
_CHUNK_BYTES = 2 << 20


class SentencePieceModel:
    """Unigram or BPE model loaded from ``.model`` file bytes. The library only parses the model and normalizes text.

    User-defined symbols, such as chat markers, are always encoded as a single piece. Overlaps are resolved by
    leftmost-longest match.
    """

    def __init__(self, model_proto: bytes):
        self._definition = model_proto
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        self._pieces = processor.id_to_piece(list(range(len(processor))))
        self._scores = processor.get_score(list(range(len(processor))))
        self._unknown = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {
            piece: i
            for i, piece in enumerate(self._pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(self._pieces)
            if processor.is_byte(i)
        }
        self._scores[self._unknown] = (
            min(self._scores[piece_id] for piece_id in self._ids.values())
            - _UNKNOWN_PENALTY
        )
        self._is_unigram = _is_unigram(model_proto)

        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in self._ids.items():
            if self._is_unigram or self._merged(piece) == [piece]:
                self._automaton.add_word(piece, (piece_id, len(piece)))
        mergeable_chars = sorted(
            {char for piece in self._ids if len(piece) > 1 for char in piece}
        )
        for char in mergeable_chars - self._ids.keys():
            self._automaton.add_word(char, (self._unknown, 1))
        self._automaton.make_automaton()

        # Record which character pairs are adjacent in any piece. Characters in no multi-character piece get index 0.
        self._letter_nos = np.zeros(0x110000, np.int32)
        self._letter_nos[list(map(ord, mergeable_chars))] = np.arange(
            1, len(mergeable_chars) + 1
        )
        self._adjacent = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        pairs = self._letters_of(
            "".join(
                {left + right for piece in self._ids for left, right in pairwise(piece)}
            )
        )
        self._adjacent[pairs[0::2], pairs[1::2]] = True

        self._adds_space = processor.normalize("a").startswith(_SPACE)
        self._spellings = pa.array(
            map(self._spelling, range(len(self._pieces))), pa.large_binary()
        )
        symbols = sorted(
            _parse_user_defined_symbols(model_proto), key=len, reverse=True
        )
        self._symbols = (
            re.compile(b"|".join(map(re.escape, symbols))) if symbols else None
        )
        self._words = {
            symbol: array("i", [self._ids[symbol.decode()]]).tobytes()
            for symbol in symbols
        }
        self._neighbours: dict[int, bool] = {}

    def __reduce__(self):
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Two adjacent characters that no piece spans always form a token boundary. Texts are split into *words* at these
        boundaries, and each distinct word is encoded once. A user-defined symbol is treated as a separate word.
        """
        normalized = [self._library.normalize(text or "") for text in texts.to_pylist()]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.large_string()))
        char_idx = self._letters_of("".join(normalized))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1][data[1:] & 0xC0 != 0x80] = ~self._adjacent.take(
            char_idx[:-1] * len(self._adjacent) + char_idx[1:]
        )
        is_start[text_offsets] = True
        if self._symbols:
            for text_span in pairwise(text_offsets.tolist()):
                for start, end in map(
                    re.Match.span, self._symbols.finditer(data, *text_span)
                ):
                    is_start[start:end] = False
                    is_start[start] = is_start[end] = True
        word_offsets = np.flatnonzero(is_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        get_cached = self._words.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [get_cached(word) or self._encode_word(word) for word in distinct_words],
            pa.large_binary(),
        )
        ids, offsets = flatten_bytes(encoded.take(words.indices))
        ids = ids.view(np.int32)
        offsets = offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        if not self._byte_ids:
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            keep_mask = (ids != self._unknown) | run_start_mask(
                ids, np.repeat(np.arange(len(texts)), np.diff(offsets))
            )
            ids = ids[keep_mask]
            offsets = sizes_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._pieces)), flat_ids, self._unknown
        )
        data, offsets = flatten_bytes(self._spellings.take(flat_ids))
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
        texts, start = [], 0
        for end in offsets[ends].tolist():
            if self._adds_space and start < end:
                first_id = flat_ids[np.searchsorted(offsets, start, side="right") - 1]
                start += self._pieces[first_id].startswith(_SPACE)
            texts.append(str(data[start:end], "utf-8", "replace"))
            start = end
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._pieces[piece_id]
        if self._library.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return (
            piece.replace(_SPACE, " ")
            if piece in self._ids
            else self._library.decode([piece_id])
        ).encode()

    def _letters_of(self, text: str) -> np.ndarray:
        return self._letter_nos.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def _encode_word(self, word: bytes) -> bytes:
        text, ids = word.decode(), array("i")
        backpointers = self._last_pieces(text)
        end = len(text)
        while end:
            piece_id = backpointers[end - 1]
            if piece_id != self._unknown:
                ids.append(piece_id)
                end -= len(self._pieces[piece_id])
                continue
            end -= 1
            ids.extend(
                map(self._byte_ids.get, reversed(text[end].encode()))
                if self._byte_ids
                else [piece_id]
            )
        packed = ids[::-1].tobytes()
        if len(self._words) < _REMEMBERED and len(word) <= _LONGEST_REMEMBERED:
            self._words[word] = packed
        return packed

    def _last_pieces(self, text: str) -> list[int]:
        """Return the Viterbi backpointers: the id of the last piece on the best path ending at each character."""
        unk_id = self._unknown
        scores = self._scores
        pair_cache = self._neighbours
        is_unigram = self._is_unigram
        n_pieces = len(scores)
        # The extra trailing element, accessed as index -1, is a sentinel for the start of the word.
        best_scores = [-math.inf] * len(text) + [0.0]
        backpointers = [unk_id] * (len(text) + 1)
        for end, (piece_id, size) in self._automaton.iter(text):
            if is_unigram:
                if (score := best_scores[end - size] + scores[piece_id]) > best_scores[
                    end
                ]:
                    best_scores[end], backpointers[end] = score, piece_id
            elif best_scores[end]:
                prev_id = backpointers[end - size]
                is_compatible = prev_id == unk_id or pair_cache.get(
                    prev_id * n_pieces + piece_id
                )
                if (
                    is_compatible
                    or is_compatible is None
                    and self._stay_apart(prev_id, piece_id)
                ):
                    best_scores[end], backpointers[end] = 0.0, piece_id
        return backpointers

    def _stay_apart(self, left: int, right: int) -> bool:
        if len(self._neighbours) >= _REMEMBERED:
            self._neighbours.clear()
        pair = [self._pieces[left], self._pieces[right]]
        self._neighbours[left * len(self._pieces) + right] = is_compatible = (
            self._merged("".join(pair)) == pair
        )
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to the text of one or two pieces, merging the highest-scoring pair first (leftmost on ties)."""
        symbols = list(text)
        ids = self._ids
        scores = self._scores
        while True:
            candidates = enumerate(map(str.__add__, symbols, symbols[1:]))
            merges = [
                (-scores[ids[piece]], pos, piece)
                for pos, piece in candidates
                if piece in ids
            ]
            if not merges:
                return symbols
            _, pos, piece = min(merges)
            symbols[pos : pos + 2] = [piece]


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add a column with each text's token ids, without truncation or BOS/EOS tokens.

    Null text produces null, and empty text an empty array. Out-of-vocabulary characters use byte fallback if the model
    supports it, and the unknown id otherwise. Rows are encoded independently, including duplicates. Other columns are
    preserved, but an existing ``output_col`` is overwritten.
    """
    model = broadcast_model(
        docs.sparkSession, SentencePieceModel(read_vocabulary(model_path))
    )
    encode = make_text_udf(
        lambda texts: model.value.encode(texts), "array<int>", _CHUNK_BYTES
    )
    return repartition_small_input(docs, text_col).withColumn(
        output_col, encode(text_col)
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from each array of token ids.

    A null array produces null, and an empty array an empty string. Control ids produce no text, null or out-of-range
    ids decode as the unknown token, and invalid UTF-8 becomes U+FFFD. Rows and columns are handled as in
    :func:`encode_pieces`.
    """
    model = broadcast_model(
        df.sparkSession, SentencePieceModel(read_vocabulary(model_path))
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.value.decode(ids)

    return df.withColumn(output_col, decode(ids_col))


def round_trip_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and their ``decoded`` text in one pass, to help find texts that a model cannot round-trip."""
    model = broadcast_model(
        docs.sparkSession, SentencePieceModel(read_vocabulary(model_path))
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, model.value.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        round_trip, "ids array<int>, decoded string", _CHUNK_BYTES
    )
    return with_struct_fields(
        repartition_small_input(docs, text_col), round_trip_udf(text_col)
    )


def _is_unigram(model_proto: bytes) -> bool:
    """Return whether the model type (field 3 of the trainer spec in field 2) is unigram (1) rather than BPE (2)."""
    trainer_spec = b"".join(
        value for field, value in _iter_protobuf_fields(model_proto) if field == 2
    )
    model_type = dict(_iter_protobuf_fields(trainer_spec)).get(3, 1)
    if model_type not in (1, 2):
        raise ValueError("only unigram and BPE models are supported")
    return model_type == 1


def _parse_user_defined_symbols(model_proto: bytes) -> list[bytes]:
    """Return the text (field 1) of each piece (model field 1) whose type (field 3) is user-defined (4)."""
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field, value in _iter_protobuf_fields(model_proto)
        if field == 1
    )
    return [piece[1] for piece in pieces if piece.get(3) == 4]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        pos += 1
        return (
            message[pos - 1]
            if message[pos - 1] < 0x80
            else message[pos - 1] & 0x7F | read_varint() << 7
        )

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[pos : pos + size]
            pos += size
