"""Queries that run the corpus operators with production settings. Each takes (spark, data_dir).

The data directory holds ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet. Tokenizer files
are loaded from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.llm.chat import render_dialogues_per_speaker, with_token_masks
from marginmill.llm.near_duplicates import cluster_near_duplicates
from marginmill.llm.packing import pack_documents, explode_sequence_segments
from marginmill.llm.pieces import round_trip_pieces
from marginmill.llm.repeats import remove_repeats
from marginmill.llm.search import quantize_vector, top_k_search
from marginmill.llm.sharding import assign_shards, shard_of
from marginmill.llm.token_counts import count_tokens
from marginmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from marginmill.storage.scratch import stage

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cross_check_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL, if any. The SQL reads views named after the input tables."""
    sql_file = resources.files(__package__) / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a similarity threshold of 0.85 and flag the document to keep in each cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a digest of its remaining text."""
    deduped_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        window_words=20,
    )
    single_spaced = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    sequences_df = pack_documents(
        read_table(spark, data_dir, "documents"), PACKING_TOKENIZER, PACKING_END_ID
    )
    segments_df = explode_sequence_segments(sequences_df).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return segments_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector("embedding", 256)
    )
    return top_k_search(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML from every speaker's perspective, with training spans and token masks."""
    return with_token_masks(
        render_dialogues_per_speaker(read_table(spark, data_dir, "conversations")),
        COUNTING_TOKENIZER,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, holding out 20% for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 equal shards and add their shard after scaling to 25. Sizes include an 8-byte key."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Slot assignment scans its input twice, so stage the records to avoid rereading the text.
    return assign_shards(stage(records_df), SHARDS).withColumn(
        "grown_shard", shard_of("doc_id", SHARDS + 1)
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = round_trip_pieces(
        read_table(spark, data_dir, "documents"), PIECE_MODEL
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(array_size(ids)) AS n_tokens",
        "decoded <=> text AS round_trips",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
