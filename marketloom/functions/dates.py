"""Date and date-range helpers, all independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

Day = date | str

SECONDS_PER_HOUR = 3600


def as_date(day: Day) -> date:
    """Convert a date or yyyy-mm-dd string to a date. Invalid strings raise ``ValueError``."""
    return date.fromisoformat(day) if isinstance(day, str) else day


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    @classmethod
    def of(cls, start: Day, end: Day | None = None) -> "Period":
        """Create a period from ``start`` to ``end``, or a single-day period if ``end`` is omitted."""
        return cls(as_date(start), as_date(end or start))

    def covers(self, date_col: Column) -> Column:
        return date_col.between(lit(self.start), lit(self.end))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date, or return null. A plain cast would also accept ``2025-1``."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def leading_day(text: Column) -> Column:
    """Parse the date prefix of a date or timestamp string without time zone conversion."""
    return parse_iso_date(substring(text, 1, 10))


def in_range(date_col: Column, start: Day, end: Day | None = None) -> Column:
    """Check whether ``date_col`` is between ``start`` and ``end``, inclusive. Omit ``end`` for no upper bound."""
    return (
        date_col >= lit(as_date(start))
        if end is None
        else Period.of(start, end).covers(date_col)
    )


def day_start(day: Day) -> Column:
    """Return a timestamp literal for midnight UTC at the start of ``day``."""
    return lit(datetime.combine(as_date(day), time.min, timezone.utc))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()
