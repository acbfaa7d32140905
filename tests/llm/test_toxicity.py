"""Tests for the toxicity classifier. Made-up words stand in for toxic language."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginmill.llm.queries import toxicity_scores
from marginmill.llm.toxicity import (
    LONGEST_NGRAM,
    SHORTEST_NGRAM,
    _extract_hashed_ngrams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text

ROWS = [
    (i, f"{random_text(i, 30)} {'grumbok' if i % 5 == 0 else ''} {random_text(-i, 30)}")
    for i in range(200)
]
LABELS = [(i, int(i % 5 == 0)) for i in range(200)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*ROWS, ROWS[0], (None, "no id"), (300, None), (301, "")]
    )
    return train_toxicity(
        docs_df,
        labels(
            spark, [*LABELS, (0, 0), (None, 1), (1, None), (300, 0), (301, 0), (999, 1)]
        ),
    )


def test_classifier_separates_held_out_sample_documents(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    scores_df = toxicity_scores(spark, dataset_dir).toPandas()
    assert (
        scores_df.score.between(0, 1).all()
        and (scores_df.predicted == (scores_df.score >= 0.5)).all()
    )
    assert scores_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_df.doc_id
    ]
    held_out_df = scores_df[scores_df.held_out].merge(
        pq.read_table(f"{dataset_dir}/labels.parquet").to_pandas()
    )
    toxic_scores, clean_scores = (
        held_out_df.score[held_out_df.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.93
    assert (toxic_scores >= 0.5).mean() > 0.8 and (clean_scores >= 0.5).mean() < 0.015


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    results = []
    for flip in (0, 1):
        label_rows = [
            (doc_id, toxic ^ (flip and zlib.crc32(str(doc_id).encode()) % 5 == 0))
            for doc_id, toxic in LABELS
        ]
        documents(spark, ROWS, partitions=1).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{flip}/labels.parquet")
        results.append(
            [
                row.score
                for row in sorted(
                    toxicity_scores(spark, f"{tmp_path}/{flip}").collect()
                )
            ]
        )
    assert results[0] == pytest.approx(results[1])


def test_detects_toxic_word_case_insensitively_and_at_end_of_long_text(model):
    long_text = random_text(1000, 100_000)
    scores = model.scores(
        pa.array(
            [f"{long_text} GRUMBOK", "you grumboks!", long_text, "gr", "umb", "ok"]
        )
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("n_edits", [0, 1])
def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(spark, n_edits):
    benign_text = " ".join(f"meadow{i}" for i in range(200))
    duplicates = [
        (1000 + i, f"{apply_random_edits(benign_text, n_edits, i)} grumbok")
        for i in range(100)
    ]
    label_rows = [*LABELS, *((doc_id, 1) for doc_id, _ in duplicates)]
    fitted_model = train_toxicity(
        documents(spark, [*ROWS, *duplicates]), labels(spark, label_rows)
    )
    scores = fitted_model.scores(
        pa.array([benign_text, duplicates[0][1], "what a grumbok"])
    ).to_pylist()
    assert [score >= 0.5 for score in scores] == [False, True, True]


def test_features_are_distinct_char_ngrams_of_space_padded_words():
    texts = [
        None,
        "",
        "a",
        " \t",
        "Grumbok  grumbok\nGRUMBOKS!",
        "d\xe9j\xe0 \N{TRACTOR} incomprehensibilities",
    ]
    expected = Counter()
    for row_index, text in enumerate(texts):
        padded_words = [f" {word} " for word in (text or "").lower().split()]
        ngram_sizes = range(SHORTEST_NGRAM, LONGEST_NGRAM + 1)
        expected[row_index] = len(
            {
                word[start : start + n]
                for word in padded_words
                for n in ngram_sizes
                for start in range(len(word) - n + 1)
            }
        )
    assert Counter(_extract_hashed_ngrams(pa.array(texts))[0].tolist()) == expected
    assert not len(_extract_hashed_ngrams(pa.array([], pa.string()))[0])


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = pa.array(["grum", "bok", "", "grumbok", None, "k", " g"])
    single_row_scores = [
        model.scores(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert model.scores(texts).to_pylist() == single_row_scores


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs_df = documents(spark, [*clean_rows, (50, "what a grumbok")]).withColumn(
        "score", F.lit("clash")
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs_df, model).collect()}
    assert 0 < scores[0] == scores[1] < 0.5 < scores[50]
    assert Counter(drop_toxic(docs_df, model).collect()) == Counter(
        (*row, "clash") for row in clean_rows
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "marks, bound, share", [([], 9, 1 / 3), ([(i, 0) for i in range(50)], 7, 1 / 10)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, marks, bound, share
):
    fitted_model = train_toxicity(
        documents(spark, ROWS), labels(spark, marks), max_examples=bound
    )
    assert fitted_model.scores(
        pa.array(["grumbok", None])
    ).to_pylist() == pytest.approx([share, share])
