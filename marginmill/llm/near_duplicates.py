"""Near-duplicate document detection using min-max hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginmill.llm.banding import cluster_similar_documents
from marginmill.llm.sieve import split_by_bloom_filter
from marginmill.llm.signatures import MinHasher
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    permutations: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each input row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and the document with that id is kept. Each permutation contributes
    two signature values: its minimum and its maximum.

    - Null, empty and blank texts have no shingles, never match and are kept.
    - A text shorter than ``shingle_words`` words forms a single shingle. Text is never truncated.
    - Rows with a null id never match; they get a null ``component_id`` and are kept.
    - Rows with the same id count as one document, which can match on any of their texts.
    - Other columns are ignored. Empty input produces empty output.
    """
    hasher = MinHasher(permutations, shingle_words, both_ends=True)
    clusters = cluster_similar_documents(
        docs.select(id_col, text_col).toDF("doc_id", "text"), hasher, threshold
    )
    is_canonical = F.expr("doc_id <=> component_id AS kept")
    return clusters.select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, with all their columns.

    Rows sharing a kept id are deduplicated to the one whose text sorts first. All rows with a null id are retained.
    """
    clusters = cluster_near_duplicates(
        docs, threshold, id_col=id_col, text_col=text_col, **options
    )
    counts = (
        clusters.select(F.col(id_col).alias("id"), "kept")
        .filter("id IS NOT NULL")
        .groupBy("id", "kept")
        .count()
    )
    duplicate_ids = stage(counts.filter("NOT kept OR count > 1").drop("count"))
    candidates, non_candidates = split_by_bloom_filter(
        docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row")),
        duplicate_ids,
        "id",
    )
    joined = lookup_join(candidates, duplicate_ids, ["id"])
    unique_docs = non_candidates.select("row.*").union(
        joined.filter("kept IS NULL").select("row.*")
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text_col].asc_nulls_last())
    )
    return unique_docs.union(
        joined.filter("kept")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
