"""Streaming queries. Each replays its input tables in three batches, stopping and restarting before the last."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.lake.buckets import BucketedTable
from landfall.queries.period import RUN_TS, SINCE_YESTERDAY, start_of_day
from landfall.sources.tables import read_table
from landfall.storage import scratch_path
from landfall.streaming import landing, monitors
from landfall.streaming.jobs import replay

EXPORT_BUCKETS = 32


def event_mode_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the change events published after 00:00 UTC on 10 August."""
    since = start_of_day(date(2025, 8, 10))
    job = partial(
        landing.incremental_ingest,
        output=scratch_path(spark, "lake"),
        since=since,
        run_ts=RUN_TS,
    )
    landed_df = replay(job, read_table(spark, data_dir, "change_events"))
    return landed_df.drop(
        "changed_fields", "merged_into", "ingest_ts_utc", "ingest_date"
    )


def event_mode_lead_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the activity history of each lead with a change event published since yesterday."""
    job = partial(
        landing.refresh_touched_leads,
        activities=BucketedTable(
            read_table(spark, data_dir, "activities"), "lead_id", EXPORT_BUCKETS
        ),
        output=scratch_path(spark, "lake"),
        since=start_of_day(SINCE_YESTERDAY.start),
        run_ts=RUN_TS,
    )
    return replay(job, _read_narrow_events(spark, data_dir)).select(
        "id", "lead_id", "_type", "activity_at"
    )


def stream_page_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest activities from a stream of API responses, quarantining invalid responses."""
    job = partial(landing.land_pages, output=scratch_path(spark, "lake"))
    landed_df = replay(job, read_table(spark, data_dir, "api_responses"))
    return landed_df.select(
        "org_id",
        "id",
        "lead_id",
        "_type",
        "activity_at",
        "ingest_ts_utc",
        "ingest_date",
    )


def stream_event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's upserts and deletes, and return the current objects."""
    job = partial(landing.apply_changes, output=scratch_path(spark, "objects"))
    return replay(job, read_table(spark, data_dir, "change_events"))


def stream_drop_relanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed activities, emitting each distinct version once."""
    job = partial(landing.pass_new_versions, output=scratch_path(spark, "versions"))
    versions_df = replay(job, read_table(spark, data_dir, "landed_activities"))
    return versions_df.select("org_id", "payload_sha256", "id", "lead_id")


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate change event counts and publish latency by hour, object type and action."""
    job = partial(monitors.hourly_changes, output=scratch_path(spark, "hourly"))
    return replay(job, _read_narrow_events(spark, data_dir))


def stream_lead_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each lead's change events, starting a new session after a gap of more than 30 minutes."""
    job = partial(monitors.change_bursts, output=scratch_path(spark, "bursts"))
    return replay(job, _read_narrow_events(spark, data_dir))


def stream_throttle_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which each org hit rate limits or server errors."""
    job = partial(monitors.throttled_orgs, output=scratch_path(spark, "throttling"))
    return replay(job, read_table(spark, data_dir, "api_responses").drop("body"))


def stream_landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each lead update to the lead's next ingestion, flagging it as missed if none occurs within two days."""
    job = partial(monitors.landing_freshness, output=scratch_path(spark, "freshness"))
    return replay(
        job,
        _read_narrow_events(spark, data_dir),
        read_table(spark, data_dir, "landed_leads"),
    )


def _read_narrow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read change events without their large columns, to avoid copying unused data during replay."""
    return read_table(spark, data_dir, "change_events").drop(
        "payload", "changed_fields"
    )
