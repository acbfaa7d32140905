"""Calendar expressions. A month is represented by the date of its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginmill.functions.text import TOTAL


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(month: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one even across year boundaries."""
    return F.year(month) * 12 + F.month(month)


def month_label(month: Column | str) -> Column:
    """Format a month as ``YYYY-MM``, or ``TOTAL`` for the null month of a rollup."""
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit(TOTAL))
