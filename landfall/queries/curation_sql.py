"""DuckDB reference SQL for the curation queries."""

from landfall.queries.shared_sql import (
    ACTIVITY_TIME,
    json_object_or_null,
    field,
    select_rows_with_id,
    is_object,
    json_type,
    qualify_latest,
)

_STRICT_FIELDS = ("id", "lead_id", "_type", "activity_at", "date_created", "duration")

STRICT_SCHEMA_ACTIVITIES = f"""
WITH fields AS (
    SELECT *, {", ".join(f"{field('payload', name)} AS {name}" for name in _STRICT_FIELDS)} FROM landed_activities),
judged AS (
    SELECT *, {ACTIVITY_TIME} AS activity_time,
           CASE WHEN NOT {is_object("payload")} THEN 'not_json' WHEN coalesce(id, '') = '' THEN 'no_id'
                WHEN coalesce(lead_id, '') = '' THEN 'no_lead' WHEN activity_time IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(duration, '[0-9]{{1,18}}') THEN 'bad_duration' END AS reject_reason
    FROM fields)
SELECT org_id, ingest_ts_utc, id, reject_reason, lead_id, _type, activity_time,
       try_cast(duration AS BIGINT) AS duration_s
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT org_id, ingest_ts_utc, id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

LATEST_ACTIVITY_SNAPSHOT = f"""
SELECT org_id, id, lead_id, _type, activity_at, status, ingest_ts_utc,
       min(ingest_ts_utc) OVER activity AS first_ingest_ts, count(DISTINCT ingest_ts_utc) OVER activity AS n_batches
FROM {select_rows_with_id("landed_activities", "lead_id", "_type", "activity_at", "status")}
WINDOW activity AS (PARTITION BY org_id, id)
{qualify_latest("org_id, id")}
"""

LEAD_SNAPSHOT_UPSERT = f"""
SELECT org_id, id, status_label, date_updated, ingest_ts_utc, payload
FROM {select_rows_with_id("landed_leads", "status_label", "date_updated")}
{qualify_latest("org_id, id")}
"""

LEAD_STATUS_HISTORY = f"""
WITH sightings AS (FROM {select_rows_with_id("landed_leads", "status_label")} {qualify_latest("org_id, id, ingest_ts_utc")}),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY org_id, id ORDER BY ingest_ts_utc)
              - row_number() OVER (PARTITION BY org_id, id, status_label ORDER BY ingest_ts_utc) AS island
    FROM sightings),
periods AS (
    SELECT org_id, id, status_label, min(ingest_ts_utc) AS valid_from, count(*) AS n_sightings
    FROM islands GROUP BY org_id, id, status_label, island)
SELECT org_id, id, (row_number() OVER history)::INTEGER AS period_no, status_label, valid_from,
       lead(valid_from) OVER history AS valid_to, n_sightings
FROM periods WINDOW history AS (PARTITION BY org_id, id ORDER BY valid_from)
"""

ACTIVITY_FIELD_CHANGES = f"""
WITH versions AS MATERIALIZED (FROM {select_rows_with_id("landed_activities")} {qualify_latest("org_id, id, ingest_ts_utc")}),
pairs AS MATERIALIZED (
    SELECT *, lag(ingest_ts_utc) OVER history AS previous_ts, lag(payload) OVER history AS previous
    FROM versions WINDOW history AS (PARTITION BY org_id, id ORDER BY ingest_ts_utc) QUALIFY previous <> payload),
older AS (
    SELECT org_id, pairs.id, ingest_ts_utc, f.key AS field_name, previous_ts, f.value ->> '$' AS old_value
    FROM pairs, json_each(previous) f),
newer AS (
    SELECT org_id, pairs.id, ingest_ts_utc, f.key AS field_name, previous_ts, f.value ->> '$' AS new_value
    FROM pairs, json_each(payload) f)
SELECT org_id, id, ingest_ts_utc, field_name, previous_ts, old_value, new_value
FROM older FULL JOIN newer USING (org_id, id, ingest_ts_utc, field_name, previous_ts)
WHERE old_value IS DISTINCT FROM new_value
"""

LEAD_CUSTOM_FIELDS = f"""
SELECT leads.id AS lead_id, f.key AS field_name, {json_type("f.value")} AS json_type, f.value ->> '$' AS value_text,
       CASE WHEN json_type IN ('integer', 'fraction') THEN value_text::DOUBLE END AS value_number
FROM leads, json_each({json_object_or_null("custom")}) f
"""
