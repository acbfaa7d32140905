"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

This online algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) places each item so as to minimize the sum
of squared counts of open sequences per fill level. That keeps a few sequences open at many levels, so most items
find an exact fit. Each partition is packed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.batches import (
    to_binary_array,
    iter_text_chunks,
    sizes_to_offsets,
    repartition_small_input,
    released,
    broadcast_model,
)
from marginmill.llm.byte_pairs import load_tokenizer
from marginmill.llm.vocabularies import read_vocabulary

ID_BYTES = 4
# Documents are never split to fill a gap of fewer tokens than this.
MIN_FILLABLE_GAP = 8
# To bound memory, a task flushes its open sequences once their total capacity exceeds this many tokens.
_MAX_BUFFERED_TOKENS = 16 << 20
_TOKENS_PER_BATCH = 1 << 20


class DocumentSegment(NamedTuple):
    """A contiguous slice of a document's token ids that begins at ``start`` and belongs to one sequence."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> DocumentSegment:
        return DocumentSegment(
            self.doc_id, self.doc_tokens, self.start + start, self.ids[start:end].copy()
        )


class SequencePacker:
    """Packs a stream of documents, yielding each sequence (a list of segments) as soon as it is full."""

    def __init__(
        self,
        capacity: int,
        fill_gaps: bool = True,
        max_buffered_tokens: int = _MAX_BUFFERED_TOKENS,
    ):
        self._capacity = capacity
        self._fill_gaps = fill_gaps
        self._most_open = max(max_buffered_tokens // capacity, 1)
        self._open: dict[int, list[list[DocumentSegment]]] = {}
        self._levels = np.zeros(capacity + 1, np.int32)
        self._n_open = 0

    def pack(
        self, documents: Iterable[DocumentSegment]
    ) -> Iterator[list[DocumentSegment]]:
        for document in documents:
            remainder_start = len(document.ids) // self._capacity * self._capacity
            for start in range(0, remainder_start, self._capacity):
                yield [document.part(start, start + self._capacity)]
            if remainder_start < len(document.ids):
                yield from self._place(document.part(remainder_start))
            if self._n_open > self._most_open:
                yield from self._close_all()
        yield from self._close_all()

    def best_level(self, size: int) -> int:
        """Return the fill level that minimizes the sum of squares (0 for a new sequence). Ties go to the highest."""
        open_counts = self._levels[: self._capacity - size + 1]
        source_cost = np.where(open_counts > 0, 1 - 2 * open_counts, np.inf)
        target_cost = 1 + 2 * self._levels[size:]
        # Empty and full sequences are excluded from the sum.
        source_cost[0] = target_cost[-1] = 0
        return self._capacity - size - int((source_cost + target_cost)[::-1].argmin())

    def _place(self, segment: DocumentSegment) -> Iterator[list[DocumentSegment]]:
        level = self.best_level(len(segment.ids))
        sequence = []
        if level:
            sequence = self._open[level].pop()
            self._levels[level] -= 1
            self._n_open -= 1
        sequence.append(segment)
        level += len(segment.ids)
        if level == self._capacity:
            yield sequence
        else:
            self._open.setdefault(level, []).append(sequence)
            self._levels[level] += 1
            self._n_open += 1

    def _close_all(self) -> Iterator[list[DocumentSegment]]:
        """Flush the open sequences, fullest first, optionally filling gaps with segments from the emptiest."""
        pending = [
            (level, sequence)
            for level in sorted(self._open)
            for sequence in self._open[level]
        ]
        self._open, self._levels[:], self._n_open = {}, 0, 0
        donor_idx = 0
        while donor_idx < len(pending):
            level, sequence = pending.pop()
            while (
                self._fill_gaps
                and donor_idx < len(pending)
                and self._capacity - level >= MIN_FILLABLE_GAP
            ):
                donor = pending[donor_idx][1]
                gap = self._capacity - level
                segment = donor.pop()
                sequence.append(segment.part(0, gap))
                level += len(sequence[-1].ids)
                if len(segment.ids) > gap:
                    donor.append(segment.part(gap))
                donor_idx += not donor
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    fill_gaps: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    Each text is tokenized in full and terminated with ``eos_id``. Documents longer than ``capacity`` are split into
    full sequences, and the remainder is packed normally. At the end of a partition, ``fill_gaps`` redistributes the
    emptiest sequences into the gaps of the others; if disabled, documents that fit in a sequence are never split.
    ``token_ids`` holds unpadded little-endian uint32 values, and ``pieces`` describes the document segments.
    Sequence ids are unique but not consecutive.

    - Null or empty text produces only the EOS token.
    - Every row is packed, including those with null or duplicate ids.
    - Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer = broadcast_model(
        docs.sparkSession, load_tokenizer(read_vocabulary(tokenizer_path))
    )
    texts = repartition_small_input(
        docs.select(id_col, text_col).toDF("doc_id", "text"), "text"
    )

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DocumentSegment]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"]):
                ids, offsets = tokenizer.value.encode(batch["text"][rows])
                for doc_id, start, end in zip(
                    batch["doc_id"][rows], offsets.tolist(), offsets[1:].tolist()
                ):
                    yield DocumentSegment(
                        doc_id,
                        end - start + 1,
                        0,
                        np.append(ids[start:end], np.int32(eos_id)),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequences = SequencePacker(capacity, fill_gaps).pack(
            tokenize_documents(chain([first_batch], batches))
        )
        next_id = first_batch["partition"][0].as_py() << 32
        while sequence_batch := list(
            islice(sequences, max(_TOKENS_PER_BATCH // capacity, 1))
        ):
            yield released(_to_record_batch(sequence_batch, next_id))
            next_id += len(sequence_batch)

    segment_schema = f"doc_id {texts.dtypes[0][1]}, doc_tokens long, start long, length long, offset long"
    schema = f"sequence_id long, n_tokens long, token_ids binary, pieces array<struct<{segment_schema}>>"
    # Sort within partitions so that a retried task produces the same sequences.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    with_partition_id = sorted_texts.selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "spark_partition_id() AS partition"
    )
    return with_partition_id.mapInArrow(pack_partition, schema)


def explode_sequence_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its ``token_ids`` and offset in the sequence."""
    ids_sql = f"substring(token_ids, piece.offset * {ID_BYTES} + 1, piece.length * {ID_BYTES})"
    explode_sql = f"explode(transform(pieces, piece -> struct(piece, {ids_sql} AS token_ids))) AS cut"
    return sequences.selectExpr("sequence_id", explode_sql).select(
        "sequence_id", "cut.piece.*", "cut.token_ids"
    )


def padded(token_ids: Column | str, capacity: int, pad_id: int) -> Column:
    """Right-pad a sequence's token ids to ``capacity`` tokens."""
    return F.rpad(
        token_ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )


def _to_record_batch(
    sequences: list[list[DocumentSegment]], first_id: int
) -> pa.RecordBatch:
    doc_ids, doc_tokens, starts, ids = zip(
        *(segment for sequence in sequences for segment in sequence)
    )
    list_offsets = sizes_to_offsets(list(map(len, sequences)))
    segment_offsets = sizes_to_offsets(list(map(len, ids)))
    sequence_offsets = segment_offsets[list_offsets]
    segments = {
        "doc_id": pa.array(doc_ids, doc_ids[0].type),
        "doc_tokens": doc_tokens,
        "start": starts,
        "length": np.diff(segment_offsets),
        "offset": segment_offsets[:-1]
        - np.repeat(sequence_offsets[:-1], np.diff(list_offsets)),
    }
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": np.diff(sequence_offsets),
            "token_ids": to_binary_array(
                np.concatenate(ids).astype("<u4"), sequence_offsets
            ),
            "pieces": pa.ListArray.from_arrays(
                list_offsets, pa.record_batch(segments).to_struct_array()
            ),
        }
    )
