from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marginmill.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from marginmill.llm.queries import PIECE_MODEL, sentencepiece_ids
from marginmill.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, tricky_texts

# Appending these trainer settings to a model file makes SentencePiece load the same pieces as a unigram model.
AS_UNIGRAM = bytes([0x12, 0x02, 0x18, 0x01])
# Synthetic user-defined symbols that overlap each other and regular pieces.
SYMBOLS = ["<turn>", "<turn>user", "n><", "he▁c", "▁[sep]", "🜁"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def with_symbols():
    """Return the model and the reference processor, both extended with user-defined symbols."""
    pieces = [
        bytes([0x0A, len(text), *text, 0x18, 0x04]) for text in map(str.encode, SYMBOLS)
    ]
    model_proto = read_vocabulary(PIECE_MODEL) + b"".join(
        bytes([0x0A, len(piece), *piece]) for piece in pieces
    )
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def test_sample_token_ids_match_reference_and_round_trip(
    spark, data_dir, sample_texts, library
):
    actual = sentencepiece_ids(spark, data_dir).toArrow().to_pylist()
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert {row["doc_id"]: row["ids"] for row in actual} == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(tricky_texts | st.text(" a▁", max_size=50), min_size=1, max_size=4)
)
def test_encode_and_decode_match_reference_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.lists(
            st.sampled_from(
                [*SYMBOLS, "<tur", "n>", "user", "the", " cat", " ", "[sep]", "é"]
            )
        )
    )
)
def test_user_defined_symbols_are_not_split(with_symbols, parts):
    tokenizer, reference = with_symbols
    texts = ["the cat<turn>users [sep]", *map("".join, parts)]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert tokenizer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_model_selects_highest_scoring_segmentation(sample_texts):
    model_proto = read_vocabulary(PIECE_MODEL) + AS_UNIGRAM
    tokenizer = SentencePieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = sorted(
        {word for text in list(sample_texts.values())[:20] for word in text.split()}
    ) + ["a🜁🜁b c\td"]
    ids = tokenizer.encode(pa.array(texts))
    # Use n-best search: SentencePiece's encode loses small scores to rounding next to a standalone space's -1e9.
    for text, actual in zip(texts, ids.to_pylist()):
        nbest = reference.nbest_encode_as_ids(text, 4)
        assert actual in nbest and sum(reference.get_score(actual)) == sum(
            reference.get_score(nbest[0])
        )
    assert tokenizer.decode(ids).to_pylist() == texts


def test_decode_handles_special_and_invalid_ids(model, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, 2],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [library.piece_to_id("<0x20>"), *hello_ids],
    ]
    assert model.decode(pa.array(id_lists)).to_pylist() == [
        None,
        *map(library.decode_ids, id_lists[1:]),
    ]
    invalid_id_lists = pa.array(
        [[None], [-5], [10**6], [library.piece_to_id("<0xFF>")]]
    )
    assert model.decode(invalid_id_lists).to_pylist() == [library.decode([0])] * 3 + [
        "�"
    ]


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(0, 60_000), "ab" * 20_000]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", F.lit("clash")
    )
    actual = decode_pieces(
        encode_pieces(docs_df, PIECE_MODEL), PIECE_MODEL, output_col="decoded"
    ).collect()
    assert len(actual) == len(texts) and all(row.decoded == row.text for row in actual)
    assert all(
        row.ids == (None if row.text is None else library.encode(row.text))
        for row in actual
    )
    assert encode_pieces(docs_df.limit(0), PIECE_MODEL).collect() == []
