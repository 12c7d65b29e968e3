"""Reporting period for the built-in queries."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from landfall.functions.times import DateWindow
from landfall.plans.settings import IngestSettings
from landfall.storage import scratch_path

TODAY = date(2025, 8, 24)
MONTH_TO_DATE = DateWindow(date(2025, 8, 1), TODAY)
LAST_WEEK = DateWindow(date(2025, 8, 18), TODAY)
SINCE_YESTERDAY = DateWindow(date(2025, 8, 23), TODAY)
# Page limit per search day used by this period's scheduled runs. The library has no default limit.
SEARCH_PAGE_CAP = 500


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 UTC on the given day, the time of its scheduled run."""
    return datetime.combine(day, time(23, 59, 59), UTC)


RUN_TS = end_of_day(TODAY)


def create_run_settings(
    spark: SparkSession, window: DateWindow = SINCE_YESTERDAY, **options: object
) -> IngestSettings:
    """Create the settings for today's run, writing to a new, empty lake."""
    lake_path = scratch_path(spark, "lake")
    return IngestSettings(
        lake_path,
        window.start,
        window.end,
        max_pages=SEARCH_PAGE_CAP,
        run_ts=RUN_TS,
        **options,
    )
