from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from marginmill.llm.gaps import delta_decode_runs
from marginmill.llm.queries import repeated_passages
from marginmill.llm.repeats import _WindowDeduplicator, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    deduplicate_passages,
    words,
)


def expected_digests(texts: dict[int, str | None]) -> list[tuple]:
    return [
        (
            doc_id,
            len(all_words),
            len(all_words) - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, retained_words in deduplicate_passages(
            list(texts.items()), 20
        ).items()
        for all_words in [words(texts[doc_id])]
    ]


def test_sample_passage_deduplication_matches_brute_force(
    spark, data_dir, sample_texts
):
    actual = sorted(repeated_passages(spark, data_dir).collect())
    assert actual == expected_digests(sample_texts)
    assert any(0 < row.n_removed < row.n_words for row in actual)


def test_edge_case_digests_match_brute_force(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        repeated_passages(spark, str(tmp_path)).collect()
    ) == expected_digests(dict(enumerate(EDGE_CASE_TEXTS)))


def test_deduplicates_hot_and_overlapping_windows_across_blocks(spark):
    passage = random_text(0, 9)
    texts = [
        f"{random_text(i, i % 40, vocabulary=5)}\n{passage if i % 3 else ''} {random_text(-i, 6)}"
        for i in range(150)
    ]
    rows = [
        (37 * i % 211 - 50, text)
        for i, text in enumerate([*texts, *EDGE_CASE_TEXTS, "la " * 500])
    ]
    actual = remove_repeats(
        documents(spark, rows), window_words=4, block_bytes=2500
    ).collect()
    assert {row.doc_id: words(row.text) for row in actual} == deduplicate_passages(
        rows, 4
    )
    assert all(row.n_words - row.n_removed == len(words(row.text)) for row in actual)
    assert all(
        row.text == dict(rows)[row.doc_id] for row in actual if not row.n_removed
    )


def test_preserves_whitespace_and_columns_with_null_and_duplicate_ids(spark):
    long_text = random_text(1, 200_000, vocabulary=10**6)
    rows = [
        (1, "a b c", "first"),
        (2, " x\n\na b\tc  y\n", "cut in the middle"),
        (3, "p q r", "twice"),
        (3, "p q r", "twice"),
        (None, "z a b c", "no id"),
        (4, None, "no text"),
        (5, f"{long_text} a b c", "long"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, row string")
    result_df = remove_repeats(
        docs_df.withColumns({"n_words": F.lit("clash"), "block": F.lit(7)}),
        window_words=3,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "n_words",
        "block",
        "n_removed",
    ]
    assert set(result_df.collect()) == {
        (1, "a b c", "first", 3, 7, 0),
        (2, " x\n\ny\n", "cut in the middle", 5, 7, 3),
        (3, "p q r", "twice", 3, 7, 0),
        (3, "", "twice", 3, 7, 3),
        (None, "z ", "no id", 4, 7, 3),
        (4, None, "no text", 0, 7, 0),
        (5, f"{long_text} ", "long", 200_003, 7, 3),
    }


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_heavily_duplicated_rows_are_distributed_across_blocks(request, session):
    unique_rows = [(i, random_text(i, 30)) for i in range(200)]
    duplicated_text = f"{unique_rows[3][1]} {random_text(999, 25)}"
    docs_df = documents(
        request.getfixturevalue(session),
        [*unique_rows, *[(500, duplicated_text)] * 300, *[(None, None)] * 300],
    )
    actual = (
        remove_repeats(docs_df, block_bytes=15_000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = Counter(
        [
            *unique_rows,
            (500, random_text(999, 25)),
            *[(500, "")] * 299,
            *[(None, None)] * 300,
        ]
    )
    assert Counter((row.doc_id, row.text) for row in actual) == expected
    assert max(Counter((row.doc_id, row.task) for row in actual).values()) < 150


def test_handles_corpora_without_windows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert sorted(remove_repeats(documents(spark, [(1, None), (2, "")])).collect()) == [
        (1, None, 0, 0),
        (2, "", 0, 0),
    ]


def test_sketch_has_no_false_negatives_and_few_false_positives():
    texts = [f"{random_text(0, 119)} {random_text(i + 1, 20_000)}" for i in range(3)]
    deduplicator = _WindowDeduplicator(20, shards=3, sketch_width=sum(map(len, texts)))
    blocks = [
        pa.table({"block": [i], "id": [i], "text": [text]})
        for i, text in enumerate(texts)
    ]
    sketches = pa.concat_tables(map(deduplicator.sketch, blocks))
    merged_sketches = pa.concat_tables(
        deduplicator.merge(sketches.filter(pc.field("shard") == shard))
        for shard in range(3)
    )
    candidate_windows = set(
        delta_decode_runs(
            deduplicator.candidates(
                blocks[1], merged_sketches.filter(pc.field("block") == 1)
            )["windows"]
        )[0]
    )
    assert candidate_windows >= set(range(100))
    assert len(candidate_windows) < 100 + 0.03 * 20_000
