"""Typed, current and historical views of the landed records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.plans import curation
from landfall.sources.tables import read_table
from landfall.storage import scratch_path


def strict_schema_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed activity, either cast to the strict schema or with the reason it was quarantined."""
    landed = read_table(spark, data_dir, "landed_activities")
    load_result = curation.conform_activities(landed, scratch_path(spark, "strict"))
    return load_result.accepted.unionByName(
        load_result.rejected, allowMissingColumns=True
    ).select(
        "org_id",
        "ingest_ts_utc",
        "id",
        "reject_reason",
        "lead_id",
        "_type",
        "activity_time",
        "duration_s",
    )


def latest_activity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed version of each activity, with its ingest timestamps and batch count."""
    landed = read_table(spark, data_dir, "landed_activities")
    return curation.publish_activity_snapshot(
        landed, scratch_path(spark, "snapshot")
    ).select(
        "org_id",
        "id",
        "lead_id",
        "_type",
        "activity_at",
        "status",
        "ingest_ts_utc",
        "first_ingest_ts",
        "n_batches",
    )


def lead_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the month's batches and return the lead snapshot. The middle batch arrives late and is applied twice."""
    landed = read_table(spark, data_dir, "landed_leads")
    output_path = scratch_path(spark, "leads")
    ingest_date = F.col("ingest_date")
    late_start = date(2025, 8, 11)
    late_end = date(2025, 8, 17)
    is_late = ingest_date.between(late_start, late_end)
    for batch_filter in (
        ingest_date < late_start,
        ingest_date > late_end,
        is_late,
        is_late,
    ):
        snapshot = curation.merge_documents(landed.filter(batch_filter), output_path)
    fields = ["status_label", "date_updated"]
    return with_json_fields(snapshot, "payload", fields).select(
        "org_id", "id", *fields, "ingest_ts_utc", "payload"
    )


def lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lead's status history with validity intervals."""
    return curation.build_status_history(read_table(spark, data_dir, "landed_leads"))


def activity_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level change log between consecutive landed versions of each activity."""
    return curation.detect_field_changes(
        read_table(spark, data_dir, "landed_activities")
    )


def lead_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's custom fields with their types and values."""
    return curation.custom_fields(read_table(spark, data_dir, "leads"))
