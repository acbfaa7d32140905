from __future__ import annotations

from collections import Counter

import pytest

from marginmill.llm.sieve import split_by_bloom_filter
from tests.support.sessions import explain_plan


@pytest.mark.parametrize("most_words, most_passing", [(1 << 20, 1_300), (2, 20_000)])
def test_bloom_filter_has_no_false_negatives_or_lost_rows_even_when_saturated(
    large_scale, most_words, most_passing
):
    df = large_scale.range(20_000).selectExpr("nullif(id, 7) AS key")
    candidates, unmatched = split_by_bloom_filter(
        df, df.filter("key % 20 = 0"), "key", most_words
    )
    assert "hashpartitioning" not in explain_plan(unmatched)
    candidates, unmatched = (
        [row.key for row in split_df.collect()] for split_df in (candidates, unmatched)
    )
    assert (
        set(candidates) >= set(range(0, 20_000, 20)) and len(candidates) <= most_passing
    )
    assert Counter(candidates + unmatched) == Counter(row.key for row in df.collect())


def test_empty_bloom_filter_matches_no_rows(large_scale):
    df = large_scale.range(10)
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, df.limit(0), "id")
    ] == [0, 10]
