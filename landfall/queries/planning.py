"""Pre-fetch planning queries: run validation, lead selection and request estimates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.conditions import AllOf, Equals, TimeRange, filter_by_conditions
from landfall.functions.times import DateWindow
from landfall.plans import runs, worklists
from landfall.queries.period import MONTH_TO_DATE, SINCE_YESTERDAY, TODAY, start_of_day
from landfall.sources.tables import read_table, read_tables


def run_settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run with defaults applied and page sizes clamped, or its first invalid setting."""
    return runs.validate_runs(read_table(spark, data_dir, "ingest_runs"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first lead-search request for each day of each run."""
    return runs.build_first_search_requests(
        read_table(spark, data_dir, "ingest_runs")
    ).drop("org_id")


def run_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of completed days this month that no run fully searched."""
    completed_days = DateWindow(MONTH_TO_DATE.start, TODAY - timedelta(days=1))
    return runs.find_coverage_gaps(
        *read_tables(spark, data_dir, "ingest_runs", "orgs"), completed_days
    )


def request_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row and request counts for each run."""
    return runs.estimate_request_budget(
        *read_tables(spark, data_dir, "ingest_runs", "object_updates", "activities")
    )


def lead_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads updated this month, deduplicated and numbered in first-seen order."""
    return worklists.build_numbered_worklist(
        read_table(spark, data_dir, "object_updates"), MONTH_TO_DATE
    )


def leads_updated_local_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads updated yesterday or today in their org's time zone."""
    return worklists.get_leads_by_local_day(
        *read_tables(spark, data_dir, "object_updates", "orgs"), SINCE_YESTERDAY
    )


def capped_search_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search results retained and dropped per day under a cap of two pages of five hits."""
    return worklists.compute_page_cap_losses(
        read_table(spark, data_dir, "object_updates"), page_size=5, max_pages=2
    )


def window_vs_event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads found per day by the search only, the change feed only, or both."""
    return worklists.compare_modes(
        *read_tables(spark, data_dir, "object_updates", "change_events"), MONTH_TO_DATE
    )


def lead_condition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-lost leads updated this month, excluding list-sourced leads unless created on or after 1 July."""
    this_month = TimeRange(
        "date_updated",
        start_of_day(MONTH_TO_DATE.start),
        start_of_day(TODAY + timedelta(days=1)),
    )
    not_recent = TimeRange(
        "date_created", on_or_after=start_of_day(date(2025, 7, 1)), negate=True
    )
    conditions = [
        this_month,
        Equals("status_label", "Lost", negate=True),
        AllOf([Equals("lead_source", "list"), not_recent], negate=True),
    ]
    filtered_df = filter_by_conditions(read_table(spark, data_dir, "leads"), conditions)
    return filtered_df.select(
        "id", "org_id", "status_label", "lead_source", "date_created", "date_updated"
    )
