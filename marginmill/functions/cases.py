"""Helpers for building predicates and ``CASE WHEN`` expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    return _build_case_when(
        (condition, F.lit(label)) for label, condition in conditions.items()
    ).otherwise(otherwise)


def select_by_name(selector: str, options: Mapping[str, Column]) -> Column:
    """Return the option whose key equals the value of the ``selector`` column, or null if none matches."""
    selector_col = F.col(selector)
    return _build_case_when(
        (selector_col == name, value) for name, value in options.items()
    )


def _build_case_when(cases: Iterable[tuple[Column, Column]]) -> Column:
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for case in remaining_cases:
        case_expr = case_expr.when(*case)
    return case_expr
