"""Check that queries with a SQL equivalent return the same results as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from marginmill.llm import queries
from tests.support.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.repeated_passages,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    dataset_dir = data_root / "sf0.1"
    assert_same_table(
        query(spark, str(dataset_dir)).toArrow(),
        run_sql(queries.cross_check_sql(query.__name__), dataset_dir),
    )
