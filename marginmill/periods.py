"""Reporting periods."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of ``None`` leaves that end unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def months(cls, first: str | None = None, last: str | None = None) -> Period:
        """Return the period covering months ``first`` through ``last`` inclusive, each formatted as ``YYYY-MM``."""

        def parse_month(label: str | None) -> Period:
            if label is None:
                return cls()
            start = datetime.strptime(label, "%Y-%m")
            return cls.month(start.year, start.month)

        return cls(parse_month(first).first_day, parse_month(last).last_day)

    def from_month_start(self) -> Period:
        """Return a copy with the start date truncated to the first day of its month."""
        return Period(self.first_day and self.first_day.replace(day=1), self.last_day)

    def __contains__(self, day: date) -> bool:
        return (self.first_day or day) <= day <= (self.last_day or day)

    def contains(self, column: str) -> Column:
        """Test whether a date or timestamp column is in the period, using a plain range to allow predicate pushdown."""
        timestamp = F.col(column)
        predicate = timestamp.isNotNull()
        if self.first_day:
            predicate &= timestamp >= F.lit(self.first_day).cast("timestamp_ntz")
        if self.last_day:
            predicate &= timestamp < F.date_add(F.lit(self.last_day), 1).cast(
                "timestamp_ntz"
            )
        return predicate


ALL_TIME = Period()
