"""Tests that every query handles empty tables and all-null tables."""

from __future__ import annotations

import pytest

from marginmill.llm import queries

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Expected output row count of each query for two all-null input rows.
EXPECTED_ROW_COUNTS = {
    "near_duplicate_documents": 2,
    "repeated_passages": 2,
    "packed_pieces": 2,
    "nearest_embeddings": 0,
    "chat_perspectives": 0,
    "toxicity_scores": 2,
    "document_token_counts": 2,
    "document_shards": 2,
    "sentencepiece_ids": 2,
}


@pytest.fixture(scope="module", params=[0, 2])
def folder_and_size(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hollow")
    for table_name, schema in TABLE_SCHEMAS.items():
        null_rows = spark.range(request.param, numPartitions=1).selectExpr(
            f"cast(null AS struct<{schema}>) AS row"
        )
        null_rows.select("row.*").write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder), request.param


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_query_handles_empty_and_all_null_tables(spark, folder_and_size, name):
    folder, row_count = folder_and_size
    assert len(getattr(queries, name)(spark, folder).collect()) == min(
        row_count, EXPECTED_ROW_COUNTS[name]
    )
