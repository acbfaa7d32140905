from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marginmill.llm import banding
from marginmill.llm.banding import (
    _build_comparison_tiles,
    max_band_size,
    cluster_similar_documents,
)
from marginmill.llm.fingerprints import (
    minhash_fingerprint,
    estimate_jaccard_similarity,
    cluster_by_fingerprint,
)
from marginmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from marginmill.llm.queries import near_duplicate_documents
from marginmill.llm.signatures import MinHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    apply_random_edits,
    jaccard,
    random_text,
    shingles,
)
from tests.support.sessions import explain_plan

TEXT_ID_EXPR = "struct(doc_id, 0L AS hash) AS text_id"


def test_sample_document_clusters_match_brute_force(spark, data_dir, sample_texts):
    expected = brute_force_components(list(sample_texts.items()), "0.85")
    assert sorted(near_duplicate_documents(spark, data_dir).collect()) == [
        (doc_id, len(shingles(text)), expected[doc_id], expected[doc_id] == doc_id)
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert len(set(expected.values())) < len(set(sample_texts.values()))


def test_skewed_buckets_preserve_connected_components(large_scale):
    """Cover variants that match each other but not their bucket pivots, and a chain of transitive matches."""
    base, texts = random_text(1, 300), []
    for seed in range(40):
        variant = apply_random_edits(base, 4, seed)
        texts += [
            variant,
            apply_random_edits(variant, 2, 100 + seed),
            apply_random_edits(base, seed % 4, 200 + seed),
        ]
    texts.append(random_text(2, 200))
    for seed in range(12):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    rows = list(enumerate(texts))
    clusters_df = cluster_similar_documents(
        documents(large_scale, rows),
        MinHasher(128, both_ends=True),
        0.85,
        tile_bytes=15_000,
    )
    assert {
        row.doc_id: row.component_id for row in clusters_df.collect()
    } == brute_force_components(rows, "0.85")


def test_tiles_find_similar_pairs_that_do_not_match_pivot(spark):
    class SingleBucketHasher(MinHasher):
        def _extremes(self, shingles, starts):
            return np.zeros((self.length, len(starts)), np.uint32)

    rows = list(
        enumerate(
            [
                random_text(0, 50),
                *(
                    apply_random_edits(random_text(1 + i % 9, 150), i % 6, i)
                    for i in range(90)
                ),
            ]
        )
    )
    rows.append((5, random_text(99, 150)))
    clusters_df = cluster_similar_documents(
        documents(spark, rows), SingleBucketHasher(8), 0.85, tile_bytes=10_000
    )
    assert {
        row.doc_id: row.component_id for row in clusters_df.collect()
    } == brute_force_components(rows, "0.85")


def test_bucket_skewed_by_boilerplate_avoids_all_pairs_comparison(spark):
    boilerplate = random_text(0, 104)
    unique_word_counts = [0, *[12] * 150, *[40] * 150]
    rows = [
        (i, f"{boilerplate} {random_text(i + 1, count, 10**9)}")
        for i, count in enumerate(unique_word_counts)
    ]
    texts_df = documents(spark, rows).selectExpr(TEXT_ID_EXPR, "text")
    members_df = texts_df.selectExpr(
        "0L AS bucket",
        "text_id",
        "text_id.doc_id AS component_id",
        "length(text) AS n_bytes",
    )
    rows_per_component = Counter(
        row.component_id
        for row in _build_comparison_tiles(
            members_df, texts_df, 5, Fraction("0.85"), 5_000
        ).collect()
    )
    # Documents with 12 unique words match only the boilerplate-only document; those with 40 match nothing.
    assert rows_per_component.pop(0) > 1 and rows_per_component == dict.fromkeys(
        range(1, 151), 1
    )


def test_large_component_is_tiled_once_across_buckets_shared_with_other_components(
    spark,
):
    texts_df = documents(
        spark, [(i, random_text(i, 20)) for i in range(110)]
    ).selectExpr(TEXT_ID_EXPR, "text")
    rows = [(band, i, 0, 100) for band in range(10) for i in range(100)]
    rows += [(band, 100 + band, 100 + band, 100) for band in range(10)]
    members_df = spark.createDataFrame(
        rows, "bucket long, doc_id long, component_id long, n_bytes int"
    ).coalesce(2)
    members_df = members_df.selectExpr("*", TEXT_ID_EXPR)
    rows_per_component = Counter(
        row.component_id
        for row in _build_comparison_tiles(
            members_df, texts_df, 5, Fraction("0.85"), 2_500
        ).collect()
    )
    assert rows_per_component == {0: 100} | dict.fromkeys(range(100, 110), 4)


def test_intersection_sizes_are_batched_and_exact():
    rng = np.random.default_rng(0)
    sets = [
        set(rng.choice(60, 50)) | set(rng.choice(2_000, i % 40)) for i in range(150)
    ] + [set()]
    values = np.array([value for shingle_set in sets for value in shingle_set])
    offsets = np.cumsum([0, *map(len, sets)])
    query_indices = np.arange(0, len(sets), 2)
    batches = list(banding._iter_intersection_sizes(values, offsets, query_indices))
    assert len(batches) < len(query_indices) / 10
    actual = {
        doc: row.tolist() for docs, sizes in batches for doc, row in zip(docs, sizes)
    }
    assert actual == {
        doc: [len(sets[doc] & other) for other in sets] for doc in query_indices
    }


def test_pivot_is_shingled_once_for_all_pairs(monkeypatch):
    pivot = random_text(1, 300)
    shingled_texts = []
    shingle_sets = banding.shingle_sets
    texts = [apply_random_edits(pivot, 1 + i % 9, i) for i in range(50)]
    monkeypatch.setattr(
        banding,
        "shingle_sets",
        lambda batch, width: shingled_texts.extend(batch) or shingle_sets(batch, width),
    )
    is_similar = banding._similar(
        pa.array(texts), pa.array([pivot] * 50), 5, Fraction("0.85")
    )
    assert is_similar.tolist() == [
        jaccard(shingles(text), shingles(pivot)) >= Fraction("0.85") for text in texts
    ]
    assert 0 < is_similar.sum() < 50 and len(shingled_texts) == 51


def test_clustering_handles_edge_cases_and_inclusive_threshold(spark):
    numbered_words = [f"n{i}" for i in range(104)]
    long_text = random_text(3, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE",
        "two words",
        long_text,
        apply_random_edits(long_text, 50, 1),
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:89]),
        " ".join(numbered_words[16:]),
    ]
    rows = list(enumerate(texts))
    assert jaccard(shingles(texts[-3]), shingles(texts[-2])) == Fraction("0.85")

    docs_df = documents(
        spark, [*rows, rows[3], (None, "one"), (None, None)]
    ).withColumn("component_id", F.lit("clash"))
    actual = cluster_near_duplicates(docs_df, 0.85).collect()
    expected = brute_force_components(rows, "0.85") | {None: None}
    assert len(actual) == len(rows) + 3
    for row in actual:
        assert (row.component_id, row.kept) == (
            expected[row.doc_id],
            expected[row.doc_id] == row.doc_id,
        )
    assert [expected[doc_id] for doc_id, _ in rows[-9:]] == [
        11,
        12,
        3,
        4,
        15,
        15,
        17,
        17,
        19,
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(4, 200)
    rows = [
        (5, text, "b"),
        (2, apply_random_edits(text, 1, 0), "a"),
        (7, "alone", "c"),
        (7, "alone", "c"),
        (None, text, "d"),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "key long, body string, row string"),
        0.8,
        "key",
        "body",
    )
    assert deduped_df.columns == ["key", "body", "row"]
    assert sorted(deduped_df.collect(), key=lambda row: row.row) == [
        rows[1],
        rows[2],
        rows[4],
    ]


def test_dropping_few_duplicates_does_not_shuffle_corpus(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, "a b"), (2, "A  b"), (3, "c"), (None, "c"), (None, "c")])
    )
    assert "hashpartitioning" not in explain_plan(deduped_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == {1: 1, 3: 1, None: 2}


def test_hot_doc_id_does_not_multiply_comparisons(large_scale, monkeypatch):
    texts = [random_text(i, 120) for i in range(102)]
    rows = [
        row
        for i, text in enumerate(texts[:100])
        for row in [(0, text), (i + 1, apply_random_edits(text, 1, i))]
    ]
    rows += [
        (200, texts[100]),
        (201, apply_random_edits(texts[100], 1, 0)),
        (202, texts[101]),
    ] * 50
    comparison_count = large_scale.sparkContext.accumulator(0)
    original_similar = banding._similar

    def count_comparisons(left_texts, *args):
        comparison_count.add(len(left_texts))
        return original_similar(left_texts, *args)

    monkeypatch.setattr(banding, "_similar", count_comparisons)
    deduped_df = drop_near_duplicates(documents(large_scale, rows))
    assert sorted(deduped_df.collect()) == [
        (0, min(texts[:100])),
        (200, texts[100]),
        (202, texts[101]),
    ]
    assert 101 <= comparison_count.value <= 202


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert cluster_by_fingerprint(documents(spark, [])).collect() == []


def test_min_max_hashing_is_unbiased_with_half_the_permutations():
    pairs = [
        (text, apply_random_edits(text, 3, seed))
        for seed in range(400)
        for text in [random_text(seed, 40)]
    ]
    exact_jaccard = np.array(
        [float(jaccard(shingles(left), shingles(right))) for left, right in pairs]
    )
    errors = {}
    for hasher in (MinHasher(64, both_ends=True), MinHasher(64), MinHasher(128)):
        signatures = hasher.sign(
            pa.array([text for pair in pairs for text in pair])
        ).field("signature")
        values = np.frombuffer(b"".join(signatures.to_pylist()), ">u4").reshape(
            len(pairs), 2, -1
        )
        errors[hasher] = (values[:, 0] == values[:, 1]).mean(axis=1) - exact_jaccard
    min_max_errors, same_cost_errors, same_length_errors = errors.values()
    assert abs(min_max_errors.mean()) < 0.007
    assert (
        min_max_errors.var() < 0.65 * same_cost_errors.var()
        and min_max_errors.var() < 1.2 * same_length_errors.var()
    )


def test_max_band_size_depends_on_threshold_and_signature_length():
    assert (
        max_band_size(256, 0.85),
        max_band_size(256, 0.8),
        max_band_size(160, 0.8),
    ) == (7, 6, 5)
    with pytest.raises(ValueError, match="too short"):
        max_band_size(4, 0.5)


def test_fingerprints_estimate_jaccard_and_depend_only_on_text(spark):
    text = random_text(5, 400)
    long_text = random_text(6, 200_000)
    pairs = [(text, apply_random_edits(text, n_edits, 0)) for n_edits in (0, 5, 20, 60)]
    pairs += [
        (text, random_text(7, 400)),
        (long_text, long_text[: len(long_text) // 2]),
        (None, " "),
    ]
    pairs += [(edge_case, edge_case) for edge_case in EDGE_CASE_TEXTS]
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    fingerprints = {name: minhash_fingerprint(name) for name in "ab"}
    for (left, right), row in zip(
        pairs,
        pairs_df.withColumns(
            fingerprints
            | {"alike": estimate_jaccard_similarity(*fingerprints.values())}
        ).collect(),
    ):
        assert len(row.a) == 640
        if shingles(left) == shingles(right):
            assert (row.a, row.alike) == (row.b, 1)
        else:
            assert row.alike == pytest.approx(
                float(jaccard(shingles(left), shingles(right))), abs=0.12
            )


def test_fingerprint_clusters_match_brute_force(spark):
    rows = list(
        enumerate(
            [
                *(
                    apply_random_edits(random_text(i % 12, 120), i % 5, i)
                    for i in range(70)
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = documents(spark, [*rows, rows[0], (None, "one")]).withColumn(
        "class_id", F.lit("clash")
    )
    assert dict(cluster_by_fingerprint(docs_df).collect()) == brute_force_components(
        rows, "0.8"
    ) | {None: None}
