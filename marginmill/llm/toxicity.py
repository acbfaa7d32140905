"""Toxicity classifier using character n-gram features scaled by their naive Bayes log-count ratios.

This is NBSVM (Wang and Manning, 2012) with a logistic loss, so scores are probabilities. Feature hashing bounds the
model size without a vocabulary. Features are binary, so a few insults carry as much weight in a long text as in a
short one. N-grams are limited to a single word and its surrounding spaces: cross-word n-grams are far more numerous
and mostly overfit when labels are scarce.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marginmill.llm.batches import (
    iter_text_chunks,
    flatten_bytes,
    repartition_small_input,
    released,
    run_start_mask,
    broadcast_model,
    make_text_udf,
)
from marginmill.llm.fingerprints import minhash_fingerprint
from marginmill.llm.signatures import VALUE_BYTES
from marginmill.scale.joins import lookup_join
from marginmill.storage.scratch import stage, workspace

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8
_HASH_BITS = 22
# The 32-bit FNV prime accumulates characters into a hash; the golden-ratio multiplier mixes its bits.
_FOLD = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 256 << 10
_SPACE = ord(" ")
# A majority of five MinHash values match with 99% probability at 90% Jaccard similarity, and 1% at 10% similarity.
_DEDUP_MINHASHES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with sorted hashed ``features``, ``weights`` (coefficient times log-count ratio) and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, features = _extract_hashed_ngrams(texts, self.features)
        logits = (
            np.bincount(
                rows, self.weights[np.searchsorted(self.features, features)], len(texts)
            )
            + self.bias
        )
        return pa.array((1 + np.tanh(logits / 2)) / 2)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    l2_penalty: float = 3.0,
    min_g_stat: float = 15.14,
    min_ratio: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the classifier on labelled documents (1 for toxic, 0 for clean).

    At most ``max_examples`` labels are sampled, by lowest id hash. This cap allows the labels to be broadcast, which
    avoids shuffling the corpus. A feature is dropped if its absolute log-count ratio is below ``min_ratio`` or its
    G statistic is below ``min_g_stat``. The default is the 0.01% significance level, since many n-grams are tested.
    ``l2_penalty`` is the L2 regularisation strength relative to the summed loss.

    Duplicates and near-duplicates with the same label share the weight of one example. Otherwise every n-gram of a
    heavily duplicated toxic text would be learned as toxic.

    - Labels that are null, have no id or match no document are ignored. Conflicting labels resolve to toxic.
    - Null text is treated as empty. Different texts with the same id are separate examples.
    - If a class is missing or no feature is selected, every text scores the smoothed share of toxic examples.
      With no examples this prior is 1/3, so nothing is rejected at the default threshold.
    """
    sample = labels.select(
        F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        sample.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = (
        docs.select(id_col, text_col).toDF("id", "text").join(F.broadcast(sample), "id")
    )
    labelled = labelled.select("toxic", F.make_valid_utf8("text").alias("text")).hint(
        "rebalance", "text"
    )
    with workspace(docs.sparkSession):
        # Stage the examples so the corpus is scanned once rather than on every training pass.
        examples = stage(
            labelled.withColumn("minima", minhash_fingerprint("text", _DEDUP_MINHASHES))
        )
        return _fit(_with_sample_weights(examples), l2_penalty, min_g_stat, min_ratio)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add a column with each document's toxicity probability, computed from its full text alone.

    Null and empty texts score the same as a text with no selected features. Rows are scored independently, including
    duplicates. Other columns are preserved, except that an existing ``output_col`` is overwritten.
    """
    return repartition_small_input(docs, text_col).withColumn(
        output_col, _make_scoring_udf(docs, model)(text_col)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    return repartition_small_input(docs, text_col).where(
        _make_scoring_udf(docs, model)(text_col) < threshold
    )


def _make_scoring_udf(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    model_bc = broadcast_model(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: model_bc.value.scores(texts), "double", _CHUNK_BYTES
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Downweight near-duplicates: ``weight`` is 1 / the median size of an example's same-label MinHash buckets."""
    examples = examples.withColumn("kind", F.xxhash64("toxic", "minima"))
    minhashes = (
        F.substring("minima", i * VALUE_BYTES + 1, VALUE_BYTES)
        for i in range(_DEDUP_MINHASHES)
    )
    bucket = F.explode(
        F.array(*(F.xxhash64("toxic", minhash) for minhash in minhashes))
    )
    members = (
        examples.groupBy("kind", "toxic", "minima")
        .count()
        .select("kind", "count", bucket.alias("bucket"))
    )
    bucket_sizes = stage(
        members.groupBy("bucket").agg(F.sum("count").alias("size")).where("size > 1")
    )
    dup_counts = (
        lookup_join(members, bucket_sizes, ["bucket"])
        .groupBy("kind")
        .agg(F.expr("median(coalesce(size, 1)) AS copies"))
    )
    with_dup_counts = lookup_join(
        examples, stage(dup_counts.where("copies > 1")), ["kind"]
    )
    return with_dup_counts.selectExpr(
        "toxic", "text", "1 / coalesce(copies, 1) AS weight"
    )


def _fit(
    examples: DataFrame, l2_penalty: float, min_g_stat: float, min_ratio: float
) -> ToxicityModel:
    # Each task emits a feature only once, so map-side aggregation would buffer every row without combining any.
    counts = examples.mapInArrow(
        _count_features, "feature int, toxic float, clean float"
    ).repartition("feature")
    counts = stage(
        counts.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    sums = (
        f"coalesce(sum(if(feature {op} 0, {name}, 0)), 0)"
        for op in ("<", ">=")
        for name in ("toxic", "clean")
    )
    n_toxic, n_clean, toxic_ngrams, clean_ngrams = counts.selectExpr(*sums).first()
    prior_model = ToxicityModel(
        np.zeros(0, np.int32), np.zeros(0), math.log((n_toxic + 1) / (n_clean + 2))
    )
    if not (toxic_ngrams and clean_ngrams):
        return prior_model
    ratio, g_stat = _log_count_ratio(toxic_ngrams / (toxic_ngrams + clean_ngrams))
    selected = counts.where(
        (F.col("feature") >= 0) & (F.abs(ratio) >= min_ratio) & (g_stat >= min_g_stat)
    )
    # Safe to collect: there is at most one row per hash value, regardless of corpus size.
    selected = (
        selected.select("feature", ratio.alias("ratio")).toArrow().sort_by("feature")
    )
    features, ratios = (column.to_numpy() for column in selected.columns)
    if not len(features):
        return prior_model

    scales_bc = broadcast_model(examples.sparkSession, (features, ratios))
    schema = (
        StructType()
        .add("label", "double")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    vectors = stage(
        examples.mapInArrow(
            lambda batches: _build_scaled_vectors(batches, *scales_bc.value), schema
        )
    )
    # Standardising the features would undo their scaling.
    regression = LogisticRegression(
        regParam=l2_penalty / (n_toxic + n_clean), standardization=False, maxIter=60
    )
    fitted = regression.setWeightCol("weight").fit(vectors)
    return ToxicityModel(
        features, fitted.coefficients.toArray() * ratios, fitted.intercept
    )


def _log_count_ratio(toxic_share: float) -> tuple[Column, Column]:
    """Return expressions for a feature's log-count ratio and its G statistic against a null hypothesis of zero.

    The two pseudo-counts are split by class size, so rare features are not biased towards the minority class.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    classes = [(toxic, toxic_share), (clean, 1 - toxic_share)]
    toxic_log_rate, clean_log_rate = (
        F.log(count / share + 2) for count, share in classes
    )
    terms = (
        F.when(count > 0, count * F.log(count / ((toxic + clean) * share))).otherwise(0)
        for count, share in classes
    )
    return toxic_log_rate - clean_log_rate, 2 * sum(terms)


def _extract_hashed_ngrams(
    texts: pa.Array, selected: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, n-gram hash) pairs as two arrays, filtered to ``selected`` hashes if given.

    Texts are lowercased and padded with spaces, so no n-gram spans two texts. Control characters count as spaces.
    """
    texts = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    chars = np.maximum(
        np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        ),
        _SPACE,
    )
    is_selected = np.full(1 << _HASH_BITS, selected is None)
    if selected is not None:
        is_selected[selected] = True
    row_bits = np.repeat(
        np.arange(len(texts)) << _HASH_BITS, pc.utf8_length(texts).to_numpy()
    )

    # Extend each n-gram one character at a time, stopping once it ends in a space.
    pairs, ends = [], np.flatnonzero(chars != _SPACE)
    hashes = chars[ends - 1] * _FOLD + chars[ends]
    for size in range(3, LONGEST_NGRAM + 1):
        ends += 1
        last_chars = chars.take(ends)
        hashes = hashes * _FOLD + last_chars
        if size >= SHORTEST_NGRAM:
            features = hashes * _SPREAD >> 32 - _HASH_BITS
            matches = np.flatnonzero(is_selected.take(features))
            pairs.append(row_bits[ends[matches]] | features[matches])
        active = np.flatnonzero(last_chars != _SPACE)
        hashes = hashes.take(active)
        ends = ends.take(active)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> _HASH_BITS, pairs & (1 << _HASH_BITS) - 1


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted document frequencies by feature and class. Feature -1 holds the class totals."""
    counts = np.zeros((1 + (1 << _HASH_BITS), 2), np.float32)
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            rows, features = _extract_hashed_ngrams(batch["text"][chunk])
            classes = (
                batch["toxic"][chunk].to_numpy(zero_copy_only=False).astype(np.int64)
            )
            weights = batch["weight"][chunk].to_numpy().astype(np.float32)
            np.add.at(counts[0], classes, weights)
            np.add.at(counts.ravel(), 2 * (features + 1) + classes[rows], weights[rows])
    seen = np.flatnonzero(counts.view(np.int64))
    clean, toxic = counts[seen].T
    yield released(
        pa.record_batch(
            {"feature": (seen - 1).astype(np.int32), "toxic": toxic, "clean": clean}
        )
    )


def _build_scaled_vectors(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each example as a sparse vector in the ``VectorUDT`` layout: type 0, size, indices and values."""
    fields = list(to_arrow_type(VectorUDT()))
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            labels = batch["toxic"][chunk].cast(pa.float64())
            rows, hashes = _extract_hashed_ngrams(batch["text"][chunk], features)
            offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
            indices = np.searchsorted(features, hashes)
            arrays = [
                np.zeros(len(labels), np.int8),
                np.full(len(labels), len(features), np.int32),
                pa.ListArray.from_arrays(
                    offsets, indices.astype(np.int32), fields[2].type
                ),
                pa.ListArray.from_arrays(offsets, ratios[indices], fields[3].type),
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=fields)
            yield pa.record_batch(
                {"label": labels, "weight": batch["weight"][chunk], "features": vectors}
            )
