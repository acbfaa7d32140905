"""Operators that return their input rows preserve passthrough columns of any type and name."""

from __future__ import annotations

import numpy as np
import pytest

from marginmill.llm.near_duplicates import drop_near_duplicates
from marginmill.llm.pieces import round_trip_pieces
from marginmill.llm.queries import COUNTING_TOKENIZER, PIECE_MODEL
from marginmill.llm.repeats import remove_repeats
from marginmill.llm.sharding import assign_shards
from marginmill.llm.token_counts import count_tokens
from marginmill.llm.toxicity import ToxicityModel, drop_toxic

OTHER_COLUMNS = {
    "crawl.time": "TIMESTAMP '2026-01-02 03:04:05.678901'",
    "local time": "TIMESTAMP_NTZ '2026-01-02 03:04:05'",
    "ID": "map('k', array(1.50BD, null))",
    "row": "struct(1 AS text, DATE '2026-01-02' AS row)",
    "place": "null",
    "slice_no": "X'00FF'",
    "_serial": "parse_json('{\"a\": 1}')",
}
OPERATORS = {
    "near duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "toxicity": lambda df: drop_toxic(
        df, ToxicityModel(np.zeros(0, np.int32), np.zeros(0), -1.0)
    ),
    "token counts": lambda df: count_tokens(df, COUNTING_TOKENIZER),
    "shards": lambda df: assign_shards(df, 3),
    "pieces": lambda df: round_trip_pieces(df, PIECE_MODEL),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_passthrough_columns_are_unchanged(spark, name):
    passthrough_exprs = (
        f"{value} AS `{column}`" for column, value in OTHER_COLUMNS.items()
    )
    docs_df = spark.range(2, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id = 0, 'some text', null) AS text", *passthrough_exprs
    )
    result_df = OPERATORS[name](docs_df).select(*map("`{}`".format, docs_df.columns))
    assert result_df.dtypes == docs_df.dtypes
    assert repr(result_df.orderBy("doc_id").collect()) == repr(docs_df.collect())
