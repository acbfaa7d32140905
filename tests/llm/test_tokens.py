from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginmill.llm.byte_pairs import BytePairTokenizer, load_tokenizer
from marginmill.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from marginmill.llm.token_counts import TokenCounter, count_tokens
from marginmill.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, tricky_texts


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def assert_same_ids(request):
    tokenizer_json = read_vocabulary(request.param)
    tokenizer = BytePairTokenizer(tokenizer_json)
    reference = Tokenizer.from_buffer(tokenizer_json)

    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        for text, actual in zip(texts, np.split(ids, offsets[1:-1])):
            assert (
                actual.tolist()
                == reference.encode(text or "", add_special_tokens=False).ids
            ), repr(text)[:200]

    return assert_matches_reference


def reference_token_counts(texts) -> list[int]:
    reference = Tokenizer.from_buffer(read_vocabulary(COUNTING_TOKENIZER))
    return [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_token_ids_match_reference_for_edge_cases(assert_same_ids):
    assert_same_ids(EDGE_CASE_TEXTS)
    for text in EDGE_CASE_TEXTS:
        assert_same_ids([text])


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_token_ids_match_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_token_ids_match_reference_across_unicode_planes(assert_same_ids):
    code_points = [*range(0x3100), *range(0xE000, 0x32000, 17)]
    assert_same_ids(
        [
            f"a{chr(code_point)}1{chr(code_point)}. {chr(code_point)}"
            for code_point in code_points
        ]
    )


def test_sample_token_counts_match_reference(spark, data_dir, sample_texts):
    expected = zip(sample_texts.items(), reference_token_counts(sample_texts.values()))
    assert sorted(document_token_counts(spark, data_dir).collect()) == sorted(
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in expected
    )


def test_counts_tokens_in_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(0, 100_000), "ab" * 50_000]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", F.lit("clash")
    )
    actual = count_tokens(docs_df, COUNTING_TOKENIZER).collect()
    assert len(actual) == len(texts)
    assert {row.text: row.n_tokens for row in actual} == dict(
        zip(texts, reference_token_counts(texts))
    )
    assert count_tokens(documents(spark, []), COUNTING_TOKENIZER).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert [
        count_tokens(docs_df, COUNTING_TOKENIZER).first().n_tokens
    ] == reference_token_counts(["a\N{REPLACEMENT CHARACTER}b"])


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_single_token():
    config = json.loads(read_vocabulary(COUNTING_TOKENIZER))
    single_char_tokens = [
        token for token in config["model"]["vocab"] if len(token) == 1
    ]
    config["added_tokens"] = []
    config["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate([*single_char_tokens, "ab", "bc", "abc"])
    }
    config["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    counter = TokenCounter(json.dumps(config).encode())
    assert {token for token in counter.whole_tokens.to_pylist() if len(token) > 1} == {
        b"ab",
        b"bc",
    }
    assert counter.count(pa.array(["abc", "bc"])).to_pylist() == [2, 1]


def test_unsupported_pre_tokenizer_falls_back_to_tokenizers_library():
    config = json.loads(read_vocabulary(COUNTING_TOKENIZER)) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    tokenizer_json = json.dumps(config).encode()
    with pytest.raises(ValueError, match="not supported"):
        TokenCounter(tokenizer_json)
    ids, offsets = load_tokenizer(tokenizer_json).encode(pa.array([None, "a b"]))
    assert (ids.tolist(), offsets.tolist()) == (
        Tokenizer.from_buffer(tokenizer_json).encode("a b").ids,
        [0, 0, 2],
    )
