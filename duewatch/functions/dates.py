"""Calendar periods, day-first date parsing and calendar labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    regexp_replace,
    trim,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from duewatch.functions.values import as_column

# Accepted date formats: d-M-yyyy, d/M/yyyy and yyyy-MM-dd.
DAY_FIRST_DATE = r"\A(\d{1,2})([-/])(\d{1,2})\2((?!0000)\d{4})\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Period:
    """A named date range. Both bounds are inclusive, and ``None`` means unbounded."""

    name: str
    start: date | None = None
    end: date | None = None

    def contains(self, date_col: Column | str) -> Column:
        date_col = as_column(date_col)
        if self.start and self.end:
            return date_col.between(self.start, self.end)
        if self.start:
            return date_col >= self.start
        return date_col <= self.end if self.end else date_col.isNotNull()

    def days_before(self, days: int, name: str) -> "Period":
        """Return the period covering the ``days`` calendar days immediately before this one."""
        return Period(name, self.start - timedelta(days), self.start - timedelta(1))

    def everything_before(self, name: str) -> "Period":
        return Period(name, end=self.start - timedelta(1))

    def everything_after(self, name: str) -> "Period":
        return Period(name, start=self.end + timedelta(1))

    def renamed(self, name: str) -> "Period":
        return Period(name, self.start, self.end)

    def lies_within(self, other: "Period") -> bool:
        start_in_bounds = (other.start or date.min) <= (self.start or date.min)
        return start_in_bounds and (self.end or date.max) <= (other.end or date.max)


def period_name(date_col: Column | str, periods: Sequence[Period]) -> Column:
    """Return the name of the first period containing the date, or null if none does."""
    return coalesce(
        *[when(period.contains(date_col), period.name) for period in periods]
    )


def parse_date(text: Column | str) -> Column:
    """Parse a day-first or ISO date string. Return null for other formats and invalid dates."""
    trimmed = trim(as_column(text))
    year_first = regexp_replace(trimmed, DAY_FIRST_DATE, "$4-$3-$1")
    return when(
        trimmed.rlike(f"{DAY_FIRST_DATE}|{ISO_DATE}"), year_first.try_cast("date")
    )


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_position(date_col: Column | str) -> Column:
    """Bucket a date by its day of the month."""
    day_of_month = dayofmonth(date_col)
    return (
        when(day_of_month <= 7, "days_01_07")
        .when(day_of_month <= 15, "days_08_15")
        .when(day_of_month <= 23, "days_16_23")
        .when(day_of_month > 23, "days_24_end")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def has_matured(timestamp: Column | str, date_col: Column | str, days: int) -> Column:
    """Check whether a timestamp is at or after 00:00 UTC on ``date_col + days``, regardless of session time zone."""
    return (
        unix_seconds(timestamp)
        >= (unix_date(date_col).cast("long") + days) * SECONDS_PER_DAY
    )
