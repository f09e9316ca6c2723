"""Time ranges and calendar arithmetic.

Source timestamps are timezone-naive and are never converted here, so results do not depend on
the session time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(12 * day.year + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def days(cls, first: date, last: date) -> "Period":
        """Create a period of full days from ``first`` to ``last``, inclusive."""
        return cls.between(first, last + timedelta(days=1))

    @classmethod
    def between(cls, start: date, end: date) -> "Period":
        """Create a period of full days from ``start`` (inclusive) to ``end`` (exclusive)."""
        return cls(day_start(start), day_start(end))

    @classmethod
    def since(cls, start: date) -> "Period":
        """Create a period from ``start`` (inclusive) with no upper bound."""
        return cls(start=day_start(start))

    @classmethod
    def before(cls, end: date) -> "Period":
        """Create a period up to ``end`` (exclusive) with no lower bound."""
        return cls(end=day_start(end))

    @classmethod
    def lookback(cls, last: date, days: int) -> "Period":
        """Create a period covering ``last`` and the preceding ``days`` full days."""
        return cls.days(last - timedelta(days=days), last)

    @classmethod
    def trailing(cls, as_of: datetime, days: int) -> "Period":
        """Create a period from exactly ``days`` days before ``as_of`` to ``as_of``, inclusive."""
        return cls(as_of - timedelta(days=days), as_of + timedelta(microseconds=1))

    def extended(self, days: int) -> "Period":
        """Return a copy with the end extended by ``days`` days."""
        return Period(self.start, self.end and self.end + timedelta(days=days))

    def from_start_of_month(self) -> "Period":
        """Return a copy with the start truncated to the first day of its month."""
        return Period(self.start and day_start(month_start(self.start)), self.end)

    def covers(self, column: Column | str) -> Column:
        """Check whether a timestamp is in the period. Nulls match only if neither bound is set."""
        timestamp = F.col(column) if isinstance(column, str) else column
        condition = F.lit(True)
        if self.start:
            condition &= timestamp >= timestamp_literal(self.start)
        if self.end:
            condition &= timestamp < timestamp_literal(self.end)
        return condition


ALL_TIME = Period()


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp to the first day of its month. Group by this before formatting."""
    return F.trunc(day_of(column), "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def time_bucket(column: str, minutes: int) -> Column:
    """Return a timestamp's bucket index, using fixed-width buckets of ``minutes`` minutes."""
    since_year_one = f"`{column}` - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return F.expr(f"({since_year_one}) DIV INTERVAL {minutes} MINUTES")
