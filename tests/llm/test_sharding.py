from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginmill.llm.queries import document_shards
from marginmill.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.sessions import explain_plan


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_sample_documents_populate_all_shards_without_python_udfs(
    spark, data_dir, sample_texts
):
    result_df = document_shards(spark, data_dir)
    rows = result_df.collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert "Python" not in explain_plan(result_df) + explain_plan(
        spark.range(1).select(shard_of("id", 3))
    )


def test_shard_sizes_match_weights_and_keys_move_only_to_or_from_changed_shard(spark):
    layouts = {
        "before": [1, 2, 4, 1],
        "added": [1, 2, 4, 1, 2],
        "retired": [1, 0, 4, 1],
        "heavier": [1, 2, 4, 3],
    }
    shards_df = spark.range(40_000).select(
        *(shard_of("id", weights).alias(name) for name, weights in layouts.items())
    )
    shards_df = shards_df.toPandas()
    for name, weights in layouts.items():
        fractions = [(shards_df[name] == shard).mean() for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert set(shards_df.added[shards_df.added != shards_df.before]) == {4}
    assert set(shards_df.before[shards_df.retired != shards_df.before]) == {1}
    assert set(shards_df.heavier[shards_df.heavier != shards_df.before]) == {3}


def test_shard_assignment_is_independent_of_partitioning_and_key_type(
    spark, large_scale
):
    baseline_rows = assign_shards(spark.range(500, numPartitions=1), 3, "id").collect()
    repartitioned_rows = assign_shards(
        large_scale.range(500).repartition(7).selectExpr("int(id) AS id"), 3, "id"
    ).collect()
    assert sorted(baseline_rows) == sorted(repartitioned_rows)


def test_assigns_slots_to_edge_case_rows_and_hot_key(large_scale):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 1_000_000),
        (None, None),
        *[(77, "hot")] * 100,
    ]
    docs_df = documents(large_scale, rows).withColumns(
        {"shard": F.lit("clash"), "row_pos": F.lit("mine")}
    )
    sharded_rows = assign_shards(docs_df, 4).collect()
    assert Counter(
        (row.doc_id, row.text, row.row_pos) for row in sharded_rows
    ) == Counter((*row, "mine") for row in rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(dict(rows))
    assert_contiguous_slots(sharded_rows)
    assert assign_shards(docs_df.limit(0), 4).collect() == []


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    write_shards(spark.range(100), f"{tmp_path}/shards", 3, "id")
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards").collect())


@pytest.mark.parametrize("weights", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_of("id", weights)
