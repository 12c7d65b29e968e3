"""Timestamp and date utilities that are independent of the session time zone."""

from __future__ import annotations

import zoneinfo
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import (
    ColumnOrName,
    blank_to_null,
    cast_if_matches,
    matches_fully,
    to_column,
)

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range. A window with `start` after `end` is valid and empty."""

    start: date
    end: date

    def days(self) -> Column:
        """Return the window's dates as an array."""
        return date_range(F.lit(self.start), F.lit(self.end))

    def holds_day(self, day: ColumnOrName) -> Column:
        return to_column(day).between(self.start, self.end)

    def holds_instant(self, instant: ColumnOrName, time_zone: str = "UTC") -> Column:
        """Check whether a timestamp is within the window in `time_zone`. Uses a range predicate to allow pushdown."""
        midnight = time(tzinfo=zoneinfo.ZoneInfo(time_zone))
        start_inclusive = datetime.combine(self.start, midnight)
        end_exclusive = datetime.combine(self.end + timedelta(days=1), midnight)
        return (to_column(instant) >= start_inclusive) & (
            to_column(instant) < end_exclusive
        )

    def widened(self, days: int) -> DateWindow:
        return DateWindow(
            self.start - timedelta(days=days), self.end + timedelta(days=days)
        )


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC, not as system local time."""
    return (
        instant.replace(tzinfo=UTC)
        if instant.tzinfo is None
        else instant.astimezone(UTC)
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end`; null if `start > end`, where `sequence` would count down."""
    return F.when(start <= end, F.sequence(start, end))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format. Null if invalid."""
    return cast_if_matches(text, _DATE, "date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds, assuming UTC if it has no offset. Null if invalid."""
    text = to_column(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_offset = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(matches_fully(text, _TIME), with_offset.try_cast("timestamp_ltz"))


def cursor_time(
    primary: ColumnOrName = "activity_at", fallback: ColumnOrName = "date_created"
) -> Column:
    """Return an activity's timestamp string: `primary`, or `fallback` only if `primary` is blank."""
    return F.coalesce(blank_to_null(primary), blank_to_null(fallback))


def activity_time() -> Column:
    """Parse an activity's timestamp. An unparseable `activity_at` yields null rather than the fallback."""
    return parse_time(cursor_time())


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_date(instant: ColumnOrName, time_zone: Column) -> Column:
    return utc_date(F.from_utc_timestamp(instant, time_zone))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def valid_zone_or_null(name: ColumnOrName) -> Column:
    """Return `name` if it exactly matches an IANA time zone that Spark supports, else null. Offsets are rejected."""
    name = to_column(name)
    is_iana_zone = F.array_contains(F.split(F.lit(_zone_names()), " "), name)
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(is_iana_zone & is_supported, name)


@cache
def _zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
