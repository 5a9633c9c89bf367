"""Reporting periods. Results are always relative to the ``as_of`` argument, never the system clock."""

import calendar
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_trunc, lit


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def as_of_timestamp(as_of: datetime) -> Column:
    return lit(to_utc(as_of))


def as_of_date(as_of: datetime) -> Column:
    return lit(to_utc(as_of).date())


def truncate_to_month(col_name: str) -> Column:
    return date_trunc("month", col_name)


def add_months(dt: datetime, months: int) -> datetime:
    """Add calendar months, clamping the day to the end of the target month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    return dt.replace(
        year=year,
        month=month + 1,
        day=min(dt.day, calendar.monthrange(year, month + 1)[1]),
    )


def month_start(dt: datetime) -> datetime:
    return to_utc(dt).replace(day=1, hour=0, minute=0, second=0, microsecond=0)


@dataclass(frozen=True)
class Period:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def full_months(cls, as_of: datetime, months: int) -> "Period":
        """Return the last ``months`` complete calendar months before ``as_of``."""
        return cls.trailing_months(month_start(as_of), months)

    @classmethod
    def trailing_months(cls, as_of: datetime, months: int) -> "Period":
        """Return the trailing period of ``months`` months ending at ``as_of``."""
        return cls(add_months(to_utc(as_of), -months), to_utc(as_of))

    @classmethod
    def quarter(cls, as_of: datetime, offset: int = 0) -> "Period":
        """Return the calendar quarter containing ``as_of``, shifted by ``offset`` (-1 for the previous quarter)."""
        month = month_start(as_of)
        start = add_months(month, 3 * offset - (month.month - 1) % 3)
        return cls(start, add_months(start, 3))

    def holds(self, col_name: str) -> Column:
        return (col(col_name) >= as_of_timestamp(self.start)) & (
            col(col_name) < as_of_timestamp(self.end)
        )

    @property
    def months(self) -> list[datetime]:
        """The start of each calendar month that overlaps the period."""
        month_starts = [month_start(self.start)]
        while (next_month := add_months(month_starts[-1], 1)) < to_utc(self.end):
            month_starts.append(next_month)
        return month_starts

    @property
    def label(self) -> str:
        """First and last day, such as ``2025-10-01 to 2026-03-31``."""
        return f"{self.start:%Y-%m-%d} to {self.end - timedelta.resolution:%Y-%m-%d}"
