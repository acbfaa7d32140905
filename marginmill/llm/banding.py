"""Cluster similar documents using MinHash LSH banding, verified by exact Jaccard similarity on shingle sets.

Documents with a matching signature band share a bucket. The result is equivalent to comparing all pairs in every
bucket, but no bucket is truncated, collected or expanded into pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared with the bucket's first document, the pivot. This takes linear time and resolves
   a near-duplicate cluster of any size.
3. Members that are still in different connected components are compared in tiles of bounded size. Comparisons within
   the bucket's largest component are skipped, and each tile returns only the edges that merge components.
4. A bucket can also be large because its documents share boilerplate and little else. Before tiling such a bucket,
   the shingles unique to each member are counted, which prunes most pairs without comparing them.

Texts are joined on ``text_id``, a composite key of the document id and a hash of the text. Each comparison therefore
fetches only the text it needs, even when many rows share a document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginmill.llm.batches import (
    CHUNK_BYTES,
    ROW_BYTES,
    iter_text_chunks,
    sizes_to_offsets,
    repartition_small_input,
    concat_ranges,
    make_text_udf,
)
from marginmill.llm.sieve import split_by_bloom_filter
from marginmill.llm.signatures import SIGNATURE_SCHEMA, VALUE_BYTES, MinHasher
from marginmill.llm.words import shingle_sets
from marginmill.scale.graphs import connected_components
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage, workspace

# Maximum probability that a pair exactly at the threshold shares no band. It drops sharply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Above this many blocks to compare with all others, counting a bucket's shingles is cheaper than tiling it.
_LARGE_BUCKET_BLOCKS = 4
# Shingles in more than this fraction of a tile's documents are faster to count with a matrix than an inverted index.
_FREQUENT_SHINGLE_FRACTION = 1 / 16
# Number of documents compared with the rest of their tile in one batch.
_DOCS_PER_BATCH = 32


def max_band_size(signature_length: int, threshold: float) -> int:
    """Return the largest band size whose false negative rate is at most ``MAX_FALSE_NEGATIVE_RATE``."""
    for band_size in range(signature_length, 0, -1):
        if (1 - threshold**band_size) ** (
            signature_length // band_size
        ) <= MAX_FALSE_NEGATIVE_RATE:
            return band_size
    raise ValueError(
        f"a signature of {signature_length} values is too short for a threshold of {threshold}"
    )


def cluster_similar_documents(
    docs: DataFrame, hasher: MinHasher, threshold: float, tile_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the cluster's smallest id) for each (``doc_id``, ``text``) row."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    least = Fraction(str(threshold))
    width = hasher.shingle_words
    docs = docs.withColumn("text_id", F.expr("struct(doc_id, xxhash64(text) AS hash)"))
    with workspace(docs.sparkSession) as persist_result:
        hashed_docs = stage(
            repartition_small_input(docs, "text")
            .withColumn("signed", make_text_udf(hasher.sign, SIGNATURE_SCHEMA)("text"))
            .select(
                "doc_id",
                "text_id",
                (F.octet_length("text") + ROW_BYTES).alias("n_bytes"),
                "signed.*",
            )
            .withColumn(
                "buckets", _lsh_bucket_keys("signature", hasher.length, threshold)
            )
            .drop("signature")
        )
        eligible_docs = hashed_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = stage(
            eligible_docs.groupBy("digest").agg(
                F.min("text_id").alias("text_id"),
                F.max("n_bytes").alias("n_bytes"),
                F.any_value("buckets").alias("buckets"),
                F.count("*").alias("copies"),
            )
        )
        duplicate_digests = stage(
            representatives.filter("copies > 1").selectExpr(
                "digest", "text_id.doc_id AS neighbour"
            )
        )
        duplicate_edges = lookup_join(
            eligible_docs.selectExpr("digest", "doc_id AS node"),
            duplicate_digests,
            ["digest"],
        ).drop("digest")

        members = stage(_find_candidate_buckets(representatives))
        candidate_ids = stage(members.select("text_id").distinct())
        bloom_matches, _ = split_by_bloom_filter(
            docs.drop("doc_id"), candidate_ids, "text_id"
        )
        texts = stage(
            bloom_matches.dropDuplicates(["text_id"]).join(
                candidate_ids, "text_id", "left_semi"
            )
        )
        components = connected_components(
            duplicate_edges.unionByName(_find_pivot_edges(members, texts, width, least))
        )
        non_pivots = members.filter("size > 2 AND text_id != pivot").select(
            "bucket", "text_id", "text_id.doc_id", "n_bytes"
        )
        non_pivots = stage(
            _with_component_id(non_pivots, components, "doc_id").drop("doc_id")
        )
        tiles = _build_comparison_tiles(
            non_pivots, texts, width, least, tile_bytes
        ).groupBy("bucket", "low", "high")
        edge_schema = components.selectExpr("node", "node AS neighbour").schema
        merged_components = connected_components(
            tiles.applyInArrow(
                lambda tile: _find_merge_edges(tile, width, least), edge_schema
            )
        )

        result = _with_component_id(
            hashed_docs.select("doc_id", "n_shingles"), components, "doc_id"
        )
        return persist_result(
            _with_component_id(result, merged_components, "component_id")
        )


def _lsh_bucket_keys(signature_col: str, length: int, threshold: float) -> Column:
    band_size = max_band_size(length, threshold)
    band_bytes = band_size * VALUE_BYTES
    band_hashes = (
        f"xxhash64({i}, substring({signature_col}, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(length // band_size)
    )
    return F.expr(f"array({', '.join(band_hashes)})")


def _with_component_id(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = lookup_join(rows, components.withColumnRenamed("node", node), [node])
    return joined.withColumn("component_id", F.coalesce("component", node)).drop(
        "component"
    )


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, each with its bucket's ``pivot`` and ``size``."""
    members = representatives.select(
        "text_id", "n_bytes", F.explode("buckets").alias("bucket")
    )
    # Nearly every bucket has a single member, so count the keys before shuffling any other columns.
    bucket_sizes = stage(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    bloom_matches, _ = split_by_bloom_filter(members, bucket_sizes, "bucket")
    members = stage(
        lookup_join(bloom_matches, bucket_sizes, ["bucket"]).filter("size > 1")
    )
    return lookup_join(
        members,
        stage(members.groupBy("bucket").agg(F.min("text_id").alias("pivot"))),
        ["bucket"],
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(one: pa.Array, other: pa.Array) -> pa.Array:
        longer_texts = pc.if_else(
            pc.greater(pc.binary_length(one), pc.binary_length(other)), one, other
        )
        return pa.array(
            np.concatenate(
                [
                    _similar(one[rows], other[rows], width, least)
                    for rows in iter_text_chunks(longer_texts)
                ]
            )
        )

    pairs = stage(
        members.filter("text_id.doc_id != pivot.doc_id")
        .select("text_id", "pivot")
        .distinct()
    )
    pivots = texts.selectExpr("text_id AS pivot", "text AS pivot_text")
    similar_pairs = lookup_join(
        pairs.join(texts, "text_id"), pivots, ["pivot"], profile=pairs
    ).filter(is_similar("text", "pivot_text"))
    return similar_pairs.selectExpr(
        "text_id.doc_id AS node", "pivot.doc_id AS neighbour"
    )


def _build_comparison_tiles(
    members: DataFrame, texts: DataFrame, width: int, least: Fraction, tile_bytes: int
) -> DataFrame:
    """Replicate the texts of buckets that span multiple components into tiles keyed by ``low`` and ``high``.

    A bucket's *major* part is its largest set of members that need not be compared with each other. The bucket is split
    into blocks, with the minor blocks numbered first. Each pair of blocks forms a tile unless both are major.
    """
    members = members.withColumn("is_loose", F.lit(False))
    # A large component fills a bucket in every band. Merge those buckets so that its texts are shuffled only once.
    members = lookup_join(
        members, _find_unresolved_buckets(members, tile_bytes), ["bucket"]
    ).filter("minor > 0")
    members = members.selectExpr(
        "largest AS bucket", "text_id", "component_id", "n_bytes", "is_loose"
    )
    members = stage(members.distinct())
    unresolved_buckets = _find_unresolved_buckets(members, tile_bytes)
    large_buckets = unresolved_buckets.filter(
        F.col("minor") > _LARGE_BUCKET_BLOCKS
    ).selectExpr("bucket", "true AS is_crowded")
    if not large_buckets.isEmpty():
        members = lookup_join(members.drop("is_loose"), large_buckets, ["bucket"])
        large_bucket_texts = texts.join(
            members.filter("is_crowded").select("text_id").distinct(), "text_id"
        )
        dissimilar_docs = _find_dissimilar_documents(
            large_bucket_texts, width, least
        ).withColumn("is_crowded", F.lit(True))
        members = members.join(
            dissimilar_docs, ["text_id", "is_crowded"], "left"
        ).filter("is_alone IS NOT TRUE")
        members = stage(members.fillna({"is_loose": False}))
        unresolved_buckets = _find_unresolved_buckets(members, tile_bytes)

    blocks = (
        lookup_join(members, unresolved_buckets, ["bucket"])
        .filter("minor > 0")
        .selectExpr(
            "bucket",
            "text_id",
            "component_id",
            "if(mostly_loose, is_loose, component_id = largest) AS is_major",
            "if(is_major, minor + pmod(xxhash64(text_id), major), pmod(xxhash64(text_id), minor)) AS block",
            "if(is_major, minor, minor + major) AS partners",
        )
    )
    return (
        blocks.join(texts, "text_id")
        .selectExpr(
            "*", "explode(array_remove(sequence(0, partners - 1), block)) AS partner"
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("bucket", "low", "high", "component_id", "text")
    )


def _find_unresolved_buckets(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the buckets with pairs left to compare.

    A bucket's major part is its largest component or its ``is_loose`` members, whichever has more bytes.
    """
    return stage(
        members.groupBy("bucket", "component_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.expr("sum(if(is_loose, n_bytes, 0)) AS loose"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(n_bytes, component_id)).component_id AS largest"),
            F.expr("sum(loose) > max(n_bytes) AS mostly_loose"),
            F.expr(
                f"ceil((sum(n_bytes) - greatest(max(n_bytes), sum(loose))) / {tile_bytes}) AS minor"
            ),
            F.expr(f"ceil(greatest(max(n_bytes), sum(loose)) / {tile_bytes}) AS major"),
        )
        .filter("minor > 0")
    )


def _find_dissimilar_documents(
    texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return documents with enough unshared shingles to rule out some or all of their candidate pairs.

    Two documents with ``a`` and ``b`` unshared shingles and at most ``s`` in common have a Jaccard similarity of at
    most ``s / (s + a + b)``. ``is_alone`` is set if this bound is below the threshold ``least`` for ``b = 0``, and
    ``is_loose`` if it is below for ``b = a``. An ``is_alone`` document is therefore similar to no other document, and
    no two ``is_loose`` documents are similar.
    """

    def to_shingle_lists(chunk: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(chunk, width)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def is_below_threshold(union_size_sql: str) -> Column:
        return F.expr(
            f"(size - count) * {least.denominator} < ({union_size_sql}) * {least.numerator}L"
        )

    return (
        texts.withColumn(
            "shingles", make_text_udf(to_shingle_lists, "array<long>")("text")
        )
        .selectExpr("text_id", "size(shingles) AS size", "shingles")
        .selectExpr("text_id.*", "size", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "hash", "size")),
        )
        .filter("holders = 1")
        .groupBy(F.struct("doc_id", "hash").alias("text_id"), "size")
        .count()
        .select(
            "text_id",
            is_below_threshold("size + count").alias("is_loose"),
            is_below_threshold("size").alias("is_alone"),
        )
        .filter("is_loose")
    )


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray, size_sums: np.ndarray, least: Fraction
) -> np.ndarray:
    return (
        intersection_sizes * least.denominator
        >= (size_sums - intersection_sizes) * least.numerator
    )


def _similar(one: pa.Array, other: pa.Array, width: int, least: Fraction) -> np.ndarray:
    # A text can be in many pairs, as the pivot or with several pivots. Dictionary-encode to shingle it only once.
    texts = pa.concat_arrays([one, other]).dictionary_encode(null_encoding="encode")
    shingles, offsets = shingle_sets(texts.dictionary, width)
    sets = np.split(shingles, offsets[1:-1])
    pairs = texts.indices.to_numpy().reshape(2, len(one))
    intersection_sizes = [
        len(np.intersect1d(sets[left], sets[right], assume_unique=True))
        for left, right in pairs.T
    ]
    return _meets_jaccard_threshold(
        np.array(intersection_sizes, np.int64),
        np.diff(offsets)[pairs].sum(axis=0),
        least,
    )


def _iter_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, query_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``query_indices`` with the exact size of each set's intersection with every shingle set.

    Shingles must be encoded as small integers. Near-duplicates consist mostly of frequent shingles, which are counted
    for all pairs with one matrix multiplication. Rare shingles are counted through an inverted index.
    """
    n_docs = len(offsets) - 1
    doc_indices = np.repeat(np.arange(n_docs), np.diff(offsets))
    doc_freq = np.bincount(shingles)
    is_frequent = doc_freq > n_docs * _FREQUENT_SHINGLE_FRACTION
    in_matrix = is_frequent[shingles]
    n_frequent = is_frequent.sum()
    # float32 represents integers exactly up to 2^24.
    matrix = np.zeros(
        (n_docs, n_frequent), np.float32 if n_frequent <= 1 << 24 else np.float64
    )
    matrix[
        doc_indices[in_matrix], sizes_to_offsets(is_frequent)[shingles[in_matrix]]
    ] = 1

    rare_shingles = shingles[~in_matrix]
    rare_offsets = sizes_to_offsets(~in_matrix)[offsets]
    postings = doc_indices[~in_matrix][np.argsort(rare_shingles)]
    posting_offsets = sizes_to_offsets(doc_freq * ~is_frequent)
    for start in range(0, len(query_indices), _DOCS_PER_BATCH):
        batch = query_indices[start : start + _DOCS_PER_BATCH]
        n_rare = rare_offsets[batch + 1] - rare_offsets[batch]
        batch_shingles = rare_shingles[concat_ranges(rare_offsets[batch], n_rare)]
        flat_indices = np.repeat(
            np.repeat(np.arange(len(batch)) * n_docs, n_rare), doc_freq[batch_shingles]
        )
        flat_indices += postings[
            concat_ranges(posting_offsets[batch_shingles], doc_freq[batch_shingles])
        ]
        rare_overlap = np.bincount(flat_indices, minlength=len(batch) * n_docs).reshape(
            len(batch), n_docs
        )
        yield batch, rare_overlap + (matrix[batch] @ matrix.T).astype(np.int64)


def _find_merge_edges(tile: pa.Table, width: int, least: Fraction) -> pa.Table:
    """Return one edge for each component in the tile that merges into a component with a smaller id."""
    component_ids, labels = np.unique(
        tile["component_id"].to_numpy(), return_inverse=True
    )
    shingles, offsets = shingle_sets(tile["text"], width)
    sizes = np.diff(offsets)
    _, shingles, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)

    # Prune documents with too many unshared shingles to reach the threshold with any other document.
    is_shared = doc_freq[shingles] > 1
    n_shared = np.diff(sizes_to_offsets(is_shared)[offsets])
    is_candidate = _meets_jaccard_threshold(n_shared, sizes + n_shared, least) & (
        sizes > 0
    )
    shingles = shingles[is_shared & np.repeat(is_candidate, sizes)]
    offsets = sizes_to_offsets(n_shared[is_candidate])
    sizes = sizes[is_candidate]
    labels = labels[is_candidate]

    roots = np.arange(len(component_ids))
    query_indices = np.flatnonzero(labels != np.bincount(labels, minlength=1).argmax())
    for batch, intersection_sizes in _iter_intersection_sizes(
        shingles, offsets, query_indices
    ):
        doc_roots = roots[labels]
        if (doc_roots == doc_roots[0]).all():
            break
        should_merge = _meets_jaccard_threshold(
            intersection_sizes, sizes + sizes[batch, None], least
        ) & (doc_roots != doc_roots[batch, None])
        for i in np.flatnonzero(should_merge.any(axis=1)):
            roots_to_merge = roots[np.append(labels[should_merge[i]], labels[batch[i]])]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_merged = roots != np.arange(len(component_ids))
    id_type = tile["component_id"].type
    return pa.table(
        {
            "node": pa.array(component_ids[is_merged], id_type),
            "neighbour": pa.array(component_ids[roots[is_merged]], id_type),
        }
    )
