"""Build training sequences from raw documents: filter toxic text, deduplicate documents and passages, then pack.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the columns of ``documents``. Null and
empty texts pass through every stage and are packed as a single end token. Long texts are not truncated. A row with a
null id is never a near-duplicate and is ordered last when deduplicating passages. Extra columns, regardless of name,
are preserved until packing. An empty table produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.llm.near_duplicates import drop_near_duplicates
from marginmill.llm.packing import pack_documents
from marginmill.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_table,
    toxicity_model,
)
from marginmill.llm.repeats import remove_repeats
from marginmill.llm.toxicity import drop_toxic
from marginmill.storage.scratch import stage, workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier and update ``n_chars``. Drop rows whose words were all removed."""
    deduped = remove_repeats(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    row = deduped.row.withField("text", deduped.text)
    if "n_chars" in docs.columns:
        n_chars = F.when(deduped.n_removed > 0, F.length(deduped.text)).otherwise(
            deduped.row.n_chars
        )
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, each with its token ids, ``doc_ids`` and ``pieces``."""
    return pack_documents(docs, PACKING_TOKENIZER, PACKING_END_ID).withColumn(
        "doc_ids", F.col("pieces.doc_id")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as persist_result:
        for _, transform in STAGES[:-1]:
            docs = stage(transform(spark, docs, sf_dir))
        return persist_result(STAGES[-1][1](spark, docs, sf_dir))
