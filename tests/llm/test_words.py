from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginmill.llm.batches import iter_text_chunks, sizes_to_offsets
from marginmill.llm.gaps import delta_encode_runs, delta_decode_runs
from marginmill.llm.words import Words, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles, tricky_texts, words


@settings(deadline=None)
@given(st.lists(tricky_texts | st.sampled_from(EDGE_CASE_TEXTS), max_size=6))
def test_word_splitting_matches_reference_and_only_equal_words_share_hashes(texts):
    tokenized = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    variants = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 40,
        "a" * 39 + "b",
        "a" * 41,
        "a",
        "a\x00",
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aAbÉé"), max_size=12).map(" ".join),
        min_size=2,
        max_size=4,
    )
)
def test_shingle_set_and_intersection_sizes_match_reference(texts):
    values, offsets = shingle_sets(pa.array(texts), 3)
    sets = [set(part) for part in np.split(values, offsets[1:-1])]
    assert list(map(len, sets)) == [len(shingles(text, 3)) for text in texts]
    assert len(sets[0] & sets[1]) == len(shingles(texts[0], 3) & shingles(texts[1], 3))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**50) | st.integers(0, 300), max_size=8).map(sorted),
        max_size=5,
    )
)
def test_delta_encoding_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    offsets = sizes_to_offsets(list(map(len, runs)))
    decoded_values, decoded_offsets = delta_decode_runs(
        delta_encode_runs(values, offsets)
    )
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_chunks_cover_all_rows_and_limit_row_count_for_empty_texts():
    texts = pa.array(["x" * 5000, None, "", *[""] * 100])
    chunks = [texts[row_slice] for row_slice in iter_text_chunks(texts, 1000)]
    assert pa.concat_arrays(chunks) == texts
    assert len(chunks[0]) == 1 and max(map(len, chunks)) <= 16
