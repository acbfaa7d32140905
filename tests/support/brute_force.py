"""Brute-force reference implementations of the library's optimized algorithms."""

from __future__ import annotations

from os.path import commonprefix


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance between two strings, capped at ``max_distance + 1``."""
    if left == right:
        return 0
    if max_distance == 0 or abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    return 1 + min(edit_distance(*pair, max_distance - 1) for pair in suffix_pairs)
