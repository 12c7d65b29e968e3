"""DuckDB SQL that computes the expected final results of the streaming queries."""

from landfall.queries.shared_sql import (
    LANDED_LEAD_ID,
    json_object_or_null,
    field,
    select_rows_with_id,
    utc_day,
)

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM change_events)"

EVENT_MODE_INGEST = f"""
SELECT event_id, org_id, object_type, object_id, lead_id, event_action, occurred_at, published_at, payload
FROM {_DISTINCT_EVENTS} WHERE published_at > TIMESTAMPTZ '2025-08-10 00:00:00+00'
"""

EVENT_MODE_LEAD_REFRESH = """
SELECT DISTINCT id, lead_id, _type, activity_at FROM activities
WHERE lead_id <> ''
  AND lead_id IN (SELECT lead_id FROM change_events WHERE published_at >= TIMESTAMPTZ '2025-08-23 00:00:00+00')
"""

STREAM_PAGE_LANDING = f"""
SELECT org_id, item ->> 'id' AS id, {LANDED_LEAD_ID} AS lead_id, item ->> '_type' AS _type,
       item ->> 'activity_at' AS activity_at, requested_at AS ingest_ts_utc, {utc_day("requested_at")} AS ingest_date
FROM (SELECT org_id, request_key, requested_at, unnest(json_extract({json_object_or_null("body")}, '$.data[*]')) AS item
      FROM (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'activity' AND status < 400))
"""

STREAM_EVENT_UPSERT = f"""
SELECT org_id, object_type, object_id, event_id, lead_id, occurred_at, payload FROM {_DISTINCT_EVENTS}
QUALIFY row_number() OVER (PARTITION BY org_id, object_type, object_id ORDER BY occurred_at DESC, event_id DESC) = 1
    AND event_action NOT IN ('deleted', 'merged')
"""

STREAM_DROP_RELANDED = f"""
SELECT DISTINCT org_id, sha256(payload) AS payload_sha256, id, lead_id FROM {select_rows_with_id("landed_activities", "lead_id")}
"""

STREAM_HOURLY_CHANGES = f"""
SELECT date_trunc('hour', occurred_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, object_type, event_action,
       count(*) AS n_events, count(*) FILTER (delay > 3600000000) AS n_late, max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(published_at) - epoch_us(occurred_at) AS delay FROM {_DISTINCT_EVENTS})
GROUP BY ALL
"""

STREAM_LEAD_CHANGE_BURSTS = f"""
WITH pauses AS (
    SELECT *, epoch_us(occurred_at)
              - lag(epoch_us(occurred_at)) OVER (PARTITION BY org_id, lead_id ORDER BY occurred_at) AS pause
    FROM {_DISTINCT_EVENTS} WHERE lead_id <> '')
SELECT org_id, lead_id, min(occurred_at) AS burst_start, max(occurred_at) AS burst_end, count(*) AS n_events,
       count(*) FILTER (object_type = 'activity') AS n_activity_events
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY org_id, lead_id ORDER BY occurred_at) AS burst
      FROM pauses)
GROUP BY org_id, lead_id, burst
"""

STREAM_THROTTLE_MONITOR = """
SELECT org_id, date_trunc('minute', requested_at) - to_minutes(back) AS window_start, count(*) AS n_attempts,
       count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (status >= 500) AS n_server_errors,
       count(*) FILTER (status IS NULL) AS n_timeouts, (n_throttled + n_server_errors) / n_attempts AS retry_share
FROM (SELECT org_id, requested_at, status, unnest(range(5)) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY 1, 2 HAVING retry_share > 0
"""

STREAM_LANDING_FRESHNESS = f"""
SELECT event_id, e.org_id, object_id AS lead_id, occurred_at, min(ingest_ts_utc) AS landed_at,
       landed_at IS NULL AS is_missed
FROM change_events e
LEFT JOIN (SELECT org_id, ingest_ts_utc, {field("payload", "id")} AS id FROM landed_leads) l
    ON l.org_id = e.org_id AND l.id = object_id AND ingest_ts_utc BETWEEN occurred_at AND occurred_at + INTERVAL 48 HOUR
WHERE object_type = 'lead' AND event_action = 'updated'
GROUP BY 1, 2, 3, 4
"""
