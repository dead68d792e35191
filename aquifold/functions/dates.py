"""Column expressions for date parsing, date keys and seasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ssXXX"
DAY_FIRST = "dd/MM/yyyy"


def parse_date(text: ColumnOrName, pattern: str = ISO_DATE) -> Column:
    """Parse ``text`` as a date, returning null for malformed input and invalid dates such as 31 February."""
    return F.try_to_date(text, pattern)


def parse_timestamp(text: ColumnOrName, pattern: str = ISO_INSTANT) -> Column:
    """Parse ``text`` as a timestamp, returning null for invalid input."""
    return F.try_to_timestamp(text, F.lit(pattern))


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the ``year`` and zero-padded ``month`` columns for a date, as a mapping for ``withColumns``."""
    return {"month": F.lpad(F.month(date), 2, "0"), "year": F.year(date)}


def date_key(date: ColumnOrName) -> Column:
    """Return the integer ``yyyyMMdd`` date key, without joining to a date dimension."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def month_end_key(date: ColumnOrName) -> Column:
    """Return the date key of the last day of the month, used to key monthly facts."""
    return date_key(F.last_day(date))


def overlap_days(
    start: ColumnOrName, end: ColumnOrName, window: tuple[Column, Column]
) -> Column:
    """Return an interval's overlap with ``window`` in days (end minus start); null if disjoint or open-ended."""
    start, end = as_column(start), as_column(end)
    window_start, window_end = window
    days = F.datediff(F.least(end, window_end), F.greatest(start, window_start))
    return F.when(start.isNotNull() & end.isNotNull() & (days >= 0), days)


@dataclass(frozen=True)
class Season:
    """An annually recurring period, defined by its start and end as (month, day)."""

    opens: tuple[int, int]
    closes: tuple[int, int]

    def window(self, year: ColumnOrName) -> tuple[Column, Column]:
        """Return the season's start and end dates in ``year``."""
        start, end = (
            F.make_date(year, F.lit(month), F.lit(day))
            for month, day in (self.opens, self.closes)
        )
        return start, end
