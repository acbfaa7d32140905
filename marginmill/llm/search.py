"""Exact top-k search by inner product.

Queries and candidates are partitioned into blocks of bounded size. Each task runs a tiled matrix multiplication on one
pair of blocks and keeps the top ``k`` per query. The partial results are then merged by tree aggregation. Neither side
is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marginmill.llm.batches import group_by_block, sizes_to_offsets

BLOCK_BYTES = 32 << 20
# Tile dimensions for one matrix multiplication, sized so the scores fit in the CPU cache.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_HITS_SCHEMA = "query_id long, shard long, hits array<struct<score {}, vec_id long>>"
_INT64_INFO = np.iinfo(np.int64)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = 64,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ids must be integers, and ties are broken by the smaller id. ``exclude_self`` skips the candidate with the query's
    id. Integer vectors get exact integer scores, clamped to the 64-bit range; other vectors get double scores.

    - Rows with a null id, a null vector, or a null or non-finite component are dropped.
    - Shorter vectors are zero-padded, so an empty vector scores 0.
    - Rows are deduplicated by id, keeping the lexicographically largest vector.
    - Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError(
            f"k must be at least 1 and fan_in at least 2, not {k} and {fan_in}"
        )
    input_dfs = [
        df.select(id_col, vector_col).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    element_type = "long" if is_integral else "double"
    queries, n_queries, query_dim = _deduplicate_vectors(
        _filter_valid_vectors(input_dfs[0], element_type)
    )
    candidates, n_candidates, candidate_dim = _deduplicate_vectors(
        _filter_valid_vectors(input_dfs[1], element_type)
    )

    dim = max(query_dim, candidate_dim, 1)
    block_rows = max(block_bytes // (8 * dim), 1)
    min_shards = min(
        n_candidates // _TILE_CANDIDATES,
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks, n_shards = max(math.ceil(n_queries / block_rows), 1), max(
        math.ceil(n_candidates / block_rows), min_shards, 1
    )

    def search_block(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _compute_top_k_hits(
            *_to_matrix(block, dim), *_to_matrix(shard, dim), k, exclude_self
        )
        return hits.append_column("shard", pa.repeat(key[1], len(hits)))

    query_blocks = queries.withColumns(
        {"block": _hash_bucket(n_blocks), "shard": _explode_buckets(n_shards)}
    )
    candidate_shards = candidates.withColumns(
        {"block": _explode_buckets(n_blocks), "shard": _hash_bucket(n_shards)}
    )
    query_blocks, candidate_shards = (
        group_by_block(df, n_blocks * n_shards, "block", "shard")
        for df in (query_blocks, candidate_shards)
    )
    top_k_df = query_blocks.cogroup(candidate_shards).applyInArrow(
        search_block, _HITS_SCHEMA.format(element_type)
    )

    # Negate the scores so an ascending sort orders hits by highest score, then smallest id.
    top_k_df = top_k_df.withColumn(
        "hits",
        F.expr(
            "transform(hits, hit -> struct(-hit.score AS loss, hit.vec_id AS vec_id))"
        ),
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        top_k_df = top_k_df.groupBy(
            "query_id", F.expr(f"shard DIV {fan_in} AS shard")
        ).agg(merged.alias("hits"))
    hits_df = top_k_df.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return hits_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
    )


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def _is_finite(x: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.abs(x.cast("double")) < math.inf


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.expr(f"explode(sequence(0L, {n_buckets - 1}L))")


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    typed_df = df.select(
        F.col("id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    return typed_df.filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Keep the largest vector per id to avoid block skew. Return the rows, their count and the maximum dimension."""
    n_rows, n_ids, max_dim = df.selectExpr(
        "count(*)", "count(DISTINCT id)", "coalesce(max(size(vector)), 0)"
    ).first()
    return (
        (
            df
            if n_ids == n_rows
            else df.groupBy("id").agg(F.max("vector").alias("vector"))
        ),
        n_ids,
        max_dim,
    )


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    vectors = table["vector"].combine_chunks()
    ids = table["id"].to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    order = np.argsort(ids)
    return ids[order], matrix[order]


def _compute_top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    sentinel = _INT64_INFO.min if queries.dtype.kind == "i" else -np.inf
    k = min(k, len(ids))
    best_scores = np.full((len(query_ids), k), sentinel)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    for candidate_start in range(0, len(ids), _TILE_CANDIDATES):
        columns = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
        for query_start in range(0, len(query_ids), _TILE_QUERIES):
            rows = slice(query_start, query_start + _TILE_QUERIES)
            scores = _dot_products(queries[rows], vectors[columns])
            if exclude_self:
                scores[query_ids[rows, None] == ids[columns]] = sentinel
            top_idx = _top_k_indices(scores, k)
            # Tiles are processed in id order, so a stable sort breaks ties by the smaller id.
            merged_scores = np.hstack(
                [best_scores[rows], np.take_along_axis(scores, top_idx, 1)]
            )
            merged_ids = np.hstack([best_ids[rows], ids[columns][top_idx]])
            order = (
                merged_ids.shape[1]
                - 1
                - np.argsort(merged_scores[:, ::-1], kind="stable")[:, ::-1][:, :k]
            )
            best_scores[rows] = np.take_along_axis(merged_scores, order, 1)
            best_ids[rows] = np.take_along_axis(merged_ids, order, 1)
    is_hit = best_scores != sentinel
    hits = pa.StructArray.from_arrays(
        [best_scores[is_hit], best_ids[is_hit]], ["score", "vec_id"]
    )
    hit_lists = pa.ListArray.from_arrays(sizes_to_offsets(is_hit.sum(axis=1)), hits)
    return pa.table({"query_id": query_ids, "hits": hit_lists})


def _dot_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    scores = left @ right.T
    if queries.dtype.kind != "i":
        return np.nan_to_num(scores, copy=False)
    # Partial sums are bounded by the product of the two norms, and doubles represent integers up to 2^53 exactly.
    inexact = (
        np.linalg.norm(right, axis=1)
        >= 2.0**52 / np.maximum(np.linalg.norm(left, axis=1), 1)[:, None]
    )
    scores[inexact] = 0
    scores = scores.astype(np.int64)
    for row, column in zip(*np.nonzero(inexact)):
        exact_score = queries[row].astype(object) @ vectors[column].astype(object)
        scores[row, column] = min(max(exact_score, -_INT64_INFO.max), _INT64_INFO.max)
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest scores in column order, breaking ties by the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_top_k = scores >= kth_score
    tied_rows = np.flatnonzero(is_top_k.sum(axis=1) > k)
    is_above = scores[tied_rows] > kth_score[tied_rows]
    is_tied = scores[tied_rows] == kth_score[tied_rows]
    is_top_k[tied_rows] = is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
    return np.nonzero(is_top_k)[1].reshape(-1, k)
