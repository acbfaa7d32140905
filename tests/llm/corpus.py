"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from itertools import combinations

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\t\twords \n",
    "it's they'LL we're 'd ''s don't've 'll'",
    "a\u00a0b \u00a0 c\u3000\u3000d\u2028e\x1cf\x85g\x00h",
    "e\u0301 É İstanbul ΟΔΟΣ ß ǅ ﬁ",
    "日本語のテキスト、한국어 🙂🙂 ٣٤ ½ 12345",
    "a <|endoftext|>  <|endoftext|><|startoftext|>b <|ENDOFTEXT|> <s> <unk>",
    "x" * 300 + " " * 70 + "=" * 90,
]

_FRAGMENTS = [
    *"  \n\t'astdm1é.ΣİÉ\u00a0\u2028\u3000\u0301",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "the",
]
tricky_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_components(
    rows: list[tuple[int, str | None]], threshold: str
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [(doc_id, shingles(text)) for doc_id, text in rows], 2
    ):
        if not left.isdisjoint(right) and jaccard(left, right) >= Fraction(threshold):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def deduplicate_passages(
    rows: list[tuple[int, str | None]], width: int
) -> dict[int, list[str]]:
    """Return each document's words, dropping those in any ``width``-word window that duplicates an earlier one."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        tokens, duplicate_positions = words(text), set()
        for i in range(len(tokens) - width + 1):
            window = tuple(tokens[i : i + width])
            if window in seen:
                duplicate_positions.update(range(i, i + width))
            seen.add(window)
        result[doc_id] = [
            token for i, token in enumerate(tokens) if i not in duplicate_positions
        ]
    return result
