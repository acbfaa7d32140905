"""Exact closest-match search by edit distance, without a cross join.

Each text is split into three segments per allowed edit. k edits affect at most k segments, so a near match equals
the text once some k segments are masked in both. Each mask produces a *signature* (a blocking key), and only texts
that share one are compared.

Texts with a long common substring, such as one tyre in all its sizes, end up in the same block. An oversized block
is not compared pairwise but matched again on the masked *remainder* of its texts (the ``rest`` column): by masking
while the remainder is long, and by deletion neighborhoods once it is short, where each probe is paired with only a
bounded number of representatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from itertools import accumulate, combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginmill.scale.joins import lookup_join
from marginmill.scale.sizes import repartition_by_size
from marginmill.storage.scratch import stage, workspace

_SEGMENTS_PER_EDIT = 3
# Maximum number of comparisons a task performs for one signature.
_MAX_PAIRS = 100_000
# Maximum remainder length for matching by deletion; this length yields 137 variants for two edits.
_SHORT_REMAINDER_LENGTH = 16
# Each text explodes into about a hundred signatures, so tasks get about a hundredth of the usual input.
_BYTES_PER_TASK = 1 << 20


def find_closest_matches(
    probes: DataFrame, reference: DataFrame, max_edits: int, block_limit: int = 64
) -> DataFrame:
    """Return the ``edit_count`` and ``entry`` of the closest reference text for each ``probe``.

    ``probes`` has the column ``text``; ``reference`` has ``text`` and ``entry``. Ties go to the greatest ``entry``,
    and probes with no match within ``max_edits`` are omitted. Edits are counted in code points. A block is oversized
    above ``block_limit`` comparisons per text; this affects only performance, never the result.
    """
    if not 1 <= max_edits <= 4:
        raise ValueError(f"max_edits must be from 1 to 4, not {max_edits}")
    combined = reference.selectExpr("text", "entry", "false AS is_probe").unionByName(
        probes.selectExpr("text", "true AS is_probe"), allowMissingColumns=True
    )
    with workspace(probes.sparkSession) as persist_result:
        # Signature rows carry an ID instead of the text. The ID is nondeterministic, so materialize it before use.
        texts = stage(
            combined.filter("text IS NOT NULL")
            .groupBy("text")
            .agg(
                *map(
                    F.expr,
                    [
                        "max(entry) AS entry",
                        "any(is_probe) AS asked",
                        "every(is_probe) AS is_probe",
                    ],
                )
            )
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        # Probes with an exact match skip the fuzzy search.
        exact_matches = texts.filter("asked AND NOT is_probe").selectExpr(
            "text AS probe", "0 AS edit_count", "entry"
        )
        pairs = stage(_generate_candidate_pairs(texts, max_edits, block_limit))
        pairs_with_probe = pairs.join(
            texts.selectExpr("text_no AS probe_no", "text AS probe"), "probe_no"
        )
        fuzzy_matches = (
            lookup_join(
                pairs_with_probe,
                texts.select("text_no", "text", "entry"),
                ["text_no"],
                profile=pairs,
            )
            .withColumn("edit_count", F.levenshtein("probe", "text", max_edits))
            .filter("edit_count >= 0")
            .groupBy("probe")
            .agg(F.expr("max(struct(-edit_count AS closeness, entry)) AS best"))
            .selectExpr("probe", "-best.closeness AS edit_count", "best.entry")
        )
        return persist_result(fuzzy_matches.union(exact_matches))


def _generate_candidate_pairs(
    texts: DataFrame, max_edits: int, block_limit: int
) -> DataFrame:
    """Return distinct (``probe_no``, ``text_no``) candidate pairs that include each probe's best match."""
    is_oversized = (
        f"probes * known > least({block_limit} * (probes + known), {_MAX_PAIRS})"
    )
    pending = texts.selectExpr(
        "text_no", "is_probe", "0L AS signature", "text AS rest", "int(null) AS size"
    )
    pairs = []
    while not pairs or not pending.isEmpty():
        signatures = _masked_signatures(pending, max_edits)
        blocks = stage(
            signatures.groupBy("signature")
            .agg(
                F.expr("count_if(is_probe) AS probes"),
                F.expr("count_if(NOT is_probe) AS known"),
            )
            .filter("probes > 0 AND known > 0")
            .selectExpr("signature", f"{is_oversized} AS crowded")
        )
        members = lookup_join(signatures, blocks, ["signature"]).filter(
            "crowded IS NOT NULL"
        )
        members = stage(members.withColumn("rest", F.expr("if(crowded, rest, null)")))
        pairs.append(
            _join_on_signature(
                members.filter("is_probe AND NOT crowded"),
                members.filter("NOT is_probe AND NOT crowded"),
            )
        )
        if blocks.filter("crowded").isEmpty():
            break
        oversized = members.filter("crowded").drop("crowded").distinct()
        short = oversized.filter(f"size <= {_SHORT_REMAINDER_LENGTH}").join(
            texts.select("text_no", "entry"), "text_no"
        )
        pairs.append(_deletion_neighborhood_pairs(short, max_edits))
        pending = oversized.filter(f"size > {_SHORT_REMAINDER_LENGTH}")
    return reduce(DataFrame.unionByName, pairs).distinct()


def _join_on_signature(probes: DataFrame, reference: DataFrame) -> DataFrame:
    probe_signatures = probes.selectExpr("signature", "text_no AS probe_no")
    return probe_signatures.join(
        reference.select("signature", "text_no"), "signature"
    ).drop("signature")


def _masked_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Mask every combination of ``max_edits`` segments of ``rest`` and hash the unmasked parts into the signature.

    Segment boundaries are based on the reference text, whose remainder has length ``size``. Edits may change the
    length of a probe's masked segments, so probes try every possible ``shift`` of the text after each segment.
    """
    num_segments = max_edits * _SEGMENTS_PER_EDIT
    length_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    all_shifts = _nested_array_literal(
        accumulate(deltas, initial=0)
        for deltas in length_deltas
        if sum(map(abs, deltas)) <= max_edits
    )
    no_shift = _nested_array_literal([[0] * (max_edits + 1)])
    bounds = {
        f"cut_{i}_{end}": F.expr(
            f"int((blanks[{i}] + {end}) * size DIV {num_segments}) + shift[{i + end}]"
        )
        for i in range(max_edits)
        for end in (0, 1)
    }
    parts = [
        f"substring(rest, {start} + 1, {end} - {start})"
        for start, end in pairwise([0, *bounds, "length(rest)"])
    ]
    unmasked = ", ".join(parts[0::2])
    masked = ", ".join(parts[1::2])
    implied_size = f"length(rest) - shift[{max_edits}]"
    return (
        repartition_by_size(texts, "text_no", _BYTES_PER_TASK)
        .withColumn("shift", F.expr(f"explode(if(is_probe, {all_shifts}, {no_shift}))"))
        .filter(f"{implied_size} >= 0 AND (size IS NULL OR size = {implied_size})")
        .withColumn("size", F.expr(implied_size))
        .withColumn(
            "blanks",
            F.expr(
                f"explode({_nested_array_literal(combinations(range(num_segments), max_edits))})"
            ),
        )
        .withColumns(bounds)
        .filter(" AND ".join(f"{start} <= {end}" for start, end in pairwise(bounds)))
        .withColumn(
            "signature", F.expr(f"xxhash64(signature, size, blanks, {unmasked})")
        )
        .withColumn("rest", F.expr(f"concat({masked})"))
        .selectExpr(
            "text_no", "is_probe", "signature", "rest", f"{implied_size} AS size"
        )
    )


def _deletion_neighborhood_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Pair texts whose remainders are equal after deleting up to ``max_edits`` characters from each.

    Reference texts that differ only at the deleted positions are interchangeable for that variant, so only the
    one with the greatest entry is kept as their representative.
    """
    variants = repartition_by_size(texts, "text_no", _BYTES_PER_TASK).withColumn(
        "place_0", F.lit(1)
    )
    position_cols = [f"place_{i}" for i in range(max_edits + 1)]
    for previous_col, position_col in pairwise(position_cols):
        # Deleting at the position just past the end is a no-op.
        variants = variants.withColumn(
            position_col, F.expr(f"explode(sequence({previous_col}, length(rest) + 1))")
        )
        variants = variants.withColumn(
            "rest", F.expr(f"overlay(rest, '', {position_col}, 1)")
        )
    variants = variants.withColumn("signature", F.xxhash64("signature", "rest"))
    representatives = (
        variants.filter("NOT is_probe")
        .groupBy("signature", *position_cols)
        .agg(F.expr("max(struct(entry, text_no)) AS best"))
        .select("signature", "best.*")
    )
    return _join_on_signature(variants.filter("is_probe"), representatives)


def _nested_array_literal(values: Iterable[Iterable[int]]) -> str:
    """Build a constant SQL expression for an array of integer arrays."""
    return f"from_json('{json.dumps([list(value) for value in values])}', 'array<array<int>>')"
