"""MinHash fingerprints: compact signatures for estimating document similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.banding import cluster_similar_documents
from marginmill.llm.batches import make_text_udf
from marginmill.llm.signatures import VALUE_BYTES, MinHasher

PERMUTATIONS = 160


def minhash_fingerprint(
    text: Column | str, permutations: int = PERMUTATIONS, shingle_words: int = 5
) -> Column:
    """Compute the MinHash signature over the full text's word shingles, using four bytes per permutation.

    The result is deterministic: identical texts have identical fingerprints across runs. Null, empty and blank texts
    all get the fingerprint with every bit set.
    """
    hasher = MinHasher(permutations, shingle_words)
    return make_text_udf(lambda texts: hasher.sign(texts).field("signature"), "binary")(
        text
    )


def estimate_jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions at which two fingerprints match, or null if either is null.

    This is an unbiased estimate of the Jaccard similarity of the two shingle sets.
    """

    def compute_match_ratio(pair: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            return F.substring(pair[0], pos, VALUE_BYTES) == F.substring(
                pair[1], pos, VALUE_BYTES
            )

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(VALUE_BYTES))
        return (
            F.array_size(F.filter(starts, matches_at)) * VALUE_BYTES / F.length(pair[1])
        )

    # Wrap the pair in an array so that the fingerprints are evaluated once rather than at every position.
    return F.transform(F.array(F.array(left, right)), compute_match_ratio)[0]


def cluster_by_fingerprint(
    docs: DataFrame,
    threshold: float = 0.8,
    permutations: int = PERMUTATIONS,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and ``class_id``, the smallest id in its connected component of matches.

    Candidates are found by joining on LSH bands, and match if the Jaccard similarity of their full shingle sets is at
    least ``threshold``. Texts with no words never match. Rows with a null id get a null ``class_id``, and rows with
    the same id get the same one. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(id_col, text_col).toDF("doc_id", "text")
    clusters = cluster_similar_documents(
        texts, MinHasher(permutations, shingle_words), threshold
    )
    return clusters.select(
        F.col("doc_id").alias(id_col), F.col("component_id").alias("class_id")
    )
