"""Reports, estimates and models over leads and their activities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.plans import analytics, estimates, identity, models
from landfall.queries.period import start_of_day
from landfall.sources.scan import DEFAULT_PAGE_SIZE
from landfall.sources.tables import read_table, read_tables
from landfall.storage import scratch_path


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity volume by day and type with subtotals, deduplicating re-landed activities."""
    return analytics.daily_rollup(read_table(spark, data_dir, "landed_activities"))


def lead_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each lead's activity counts, time span and latest activity."""
    return analytics.lead_summary(*read_tables(spark, data_dir, "leads", "activities"))


def activity_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each lead's activity history at the API's maximum page size, newest first."""
    return analytics.paginate_history(
        read_table(spark, data_dir, "activities"), DEFAULT_PAGE_SIZE
    )


def activity_lead_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each activity to its lead's landed status as of the activity time."""
    return analytics.status_at_activity(
        *read_tables(spark, data_dir, "activities", "landed_leads")
    )


def inbound_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inbound call or message to the next outbound one and compute the response time."""
    return analytics.response_times(read_table(spark, data_dir, "activities"))


def merged_lead_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged lead to its surviving lead."""
    return identity.resolve_merged_leads(
        *read_tables(spark, data_dir, "change_events", "activities")
    )


def duplicate_lead_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lead to a group of leads connected by shared email addresses."""
    return identity.find_duplicate_groups(read_table(spark, data_dir, "leads"))


def approx_landed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct activities and leads landed per day and trailing week from stored daily sketches."""
    landed = read_table(spark, data_dir, "landed_activities")
    return estimates.estimate_distinct_counts(
        estimates.store_daily_sketches(landed, scratch_path(spark, "sketches"))
    )


def approx_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per endpoint."""
    return estimates.estimate_latency_percentiles(
        read_table(spark, data_dir, "api_responses")
    )


def approx_heavy_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads with at least 0.15% of all activities, which would skew a parallel fetch."""
    heavy_hitters = estimates.find_heavy_hitter_leads(
        read_table(spark, data_dir, "activities"), min_share=0.0015
    )
    return heavy_hitters.withColumnsRenamed(
        {"n_rows": "approx_rows", "n_pages": "approx_pages"}
    )


def lead_win_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lead's win probability with a model trained on leads created before July."""
    leads, activities = read_tables(spark, data_dir, "leads", "activities")
    return models.score_wins(
        leads,
        activities,
        start_of_day(date(2025, 7, 1)),
        scratch_path(spark, "win_model"),
    ).scores


def lead_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leads into five segments by activity volume and mix."""
    return models.segment_leads(
        *read_tables(spark, data_dir, "leads", "activities"),
        scratch_path(spark, "centres"),
    )
