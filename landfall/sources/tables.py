"""Schemas and readers for the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.storage import child_path

_ATTEMPTS_SCHEMA = """
    org_id bigint, endpoint string, request_key string, request_cursor string, attempt int,
    requested_at timestamp_ltz, elapsed_ms int, status int, body string"""
_LANDED_SCHEMA = (
    "org_id bigint, ingest_ts_utc timestamp_ltz, ingest_date date, payload string"
)

SCHEMAS = {
    # One row per organisation; each has its own API key.
    "orgs": "org_id bigint, org_name string, time_zone string",
    # One row per requested run, with its raw, unparsed arguments.
    "ingest_runs": """
        run_id bigint, org_id bigint, started_at timestamp_ltz, start_date string, end_date string,
        page_size string, max_pages string, lead_limit string, fetch_lead_details string,
        output_format string, api_base_url string, output_path string""",
    # The request log, with one row per HTTP attempt, and a later recording for retries.
    "api_responses": _ATTEMPTS_SCHEMA,
    "retry_responses": _ATTEMPTS_SCHEMA,
    # One row per CRM object update; the data behind the search endpoint, in tabular form.
    "object_updates": """
        update_id bigint, org_id bigint, id string, __object_type string, date_updated timestamp_ltz,
        updated_by string""",
    # Exports of the CRM's current documents and activities.
    "leads": """
        id string, org_id bigint, display_name string, status_label string, lead_source string,
        owner_id string, description string, date_created string, date_updated string,
        contacts array<struct<id: string, full_name: string, emails: array<string>, phones: array<string>>>,
        opportunities array<struct<id: string, status_type: string, value_cents: bigint>>, custom string""",
    "activities": """
        id string, lead_id string, _type string, activity_at string, date_created string, date_updated string,
        user_id string, direction string, status string, duration bigint, note string,
        envelope struct<sender: string, recipients: array<string>, subject: string>,
        attachments array<struct<filename: string, size_bytes: bigint>>""",
    # Records appended by earlier runs, one JSON payload per row.
    "landed_activities": _LANDED_SCHEMA,
    "landed_leads": _LANDED_SCHEMA,
    # One row per event delivery from the CRM's change feed.
    "change_events": """
        event_id bigint, org_id bigint, object_type string, object_id string, lead_id string,
        event_action string, occurred_at timestamp_ltz, published_at timestamp_ltz,
        changed_fields array<string>, merged_into string, payload string""",
    # The fields that downstream consumers of the lake expect.
    "field_specs": "dataset string, field_name string, field_type string, is_required boolean",
    # A generic event log from outside the CRM.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        child_path(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
