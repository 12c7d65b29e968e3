"""DuckDB SQL for the expected results of the deterministic analytics queries."""

from landfall.queries.shared_sql import (
    ACTIVITY_TIME,
    TIMED_ACTIVITIES_CTE,
    select_rows_with_id,
    qualify_latest,
    utc_day,
)

DAILY_ACTIVITY_ROLLUP = f"""
WITH newest AS (
    SELECT *, {utc_day(ACTIVITY_TIME)} AS activity_day
    FROM {select_rows_with_id("landed_activities", "lead_id", "_type", "direction", "activity_at", "date_created")}
    {qualify_latest("org_id, id")})
SELECT CASE grouping(activity_day, _type) WHEN 0 THEN 'day_type' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
       activity_day, _type, count(*) AS n_activities, count(DISTINCT nullif(lead_id, '')) AS n_leads,
       count(*) FILTER (direction = 'inbound') AS n_inbound
FROM newest GROUP BY ROLLUP (activity_day, _type) HAVING count(*) > 0
"""

LEAD_ACTIVITY_SUMMARY = f"""
WITH {TIMED_ACTIVITIES_CTE}
SELECT l.id AS lead_id, status_label, count(a.id) AS n_activities, count(*) FILTER (_type = 'Call') AS n_calls,
       count(*) FILTER (_type = 'Email') AS n_emails,
       coalesce(sum(duration) FILTER (_type = 'Call'), 0)::BIGINT AS call_seconds,
       min(activity_time) AS first_time, max(activity_time) AS last_time,
       first(_type ORDER BY activity_time DESC, a.id DESC) FILTER (activity_time IS NOT NULL) AS last_type
FROM leads l LEFT JOIN timed a ON a.lead_id = l.id GROUP BY l.id, status_label
"""

ACTIVITY_PAGINATION = f"""
WITH {TIMED_ACTIVITIES_CTE}
SELECT lead_id, ((place - 1) // 100)::INTEGER AS page_no, count(*)::INTEGER AS n_records,
       first(id ORDER BY place) AS first_id, last(id ORDER BY place) AS last_id,
       last(activity_time ORDER BY place) AS last_time, max(place) < max(total) AS has_more
FROM (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY activity_time DESC NULLS LAST, id) AS place,
             count(*) OVER (PARTITION BY lead_id) AS total
      FROM timed WHERE lead_id <> '')
GROUP BY 1, 2
"""

ACTIVITY_LEAD_STATUS_AS_OF = f"""
WITH {TIMED_ACTIVITIES_CTE}
SELECT a.id, lead_id, activity_time, ingest_ts_utc AS document_ts, status_label
FROM timed a
LEFT JOIN {select_rows_with_id("landed_leads", "status_label")} d ON d.id = lead_id AND ingest_ts_utc <= activity_time
{qualify_latest("a.id")}
"""

INBOUND_RESPONSE_TIMES = f"""
WITH {TIMED_ACTIVITIES_CTE},
replies AS (
    SELECT lead_id, activity_time, id, user_id FROM timed WHERE direction = 'outbound' AND activity_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, activity_time ORDER BY id) = 1)
SELECT a.id, a.lead_id, a.activity_time AS inbound_time, r.id AS reply_id, r.user_id AS reply_user_id,
       epoch_us(r.activity_time) - epoch_us(a.activity_time) AS wait_us
FROM (FROM timed WHERE direction = 'inbound' AND lead_id <> '' AND activity_time IS NOT NULL) a
ASOF LEFT JOIN replies r ON r.lead_id = a.lead_id AND a.activity_time < r.activity_time
"""

MERGED_LEAD_RESOLUTION = """
WITH RECURSIVE pointers AS (
    SELECT object_id, merged_into FROM change_events
    WHERE object_type = 'lead' AND event_action = 'merged' AND merged_into <> ''
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY occurred_at DESC, event_id DESC) = 1),
walk AS (
    SELECT object_id AS origin, merged_into AS reached, [object_id] AS visited FROM pointers
    UNION ALL
    SELECT origin, merged_into, list_append(visited, reached)
    FROM walk JOIN pointers ON object_id = reached WHERE NOT list_contains(visited, reached))
SELECT object_id AS lead_id, reached AS survivor_id, len(visited)::INTEGER AS n_hops,
       (SELECT count(DISTINCT id) FROM activities a WHERE a.lead_id = object_id) AS n_activities
FROM pointers LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT object_id FROM pointers)) ON origin = object_id
"""

DUPLICATE_LEAD_GROUPS = """
WITH RECURSIVE addresses AS (
    SELECT id, org_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT id, org_id, unnest(contact.emails) AS email
          FROM (SELECT id, org_id, unnest(contacts) AS contact FROM leads))
    WHERE contains(email, '@')),
links AS (SELECT DISTINCT a.id AS lead_id, b.id AS other FROM addresses a JOIN addresses b USING (org_id, address)),
reach AS (
    SELECT id AS origin, id AS lead_id FROM leads
    UNION
    SELECT origin, other FROM reach JOIN links USING (lead_id) WHERE origin < other)
SELECT lead_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY lead_id
"""

APPROX_HEAVY_LEADS = """
SELECT lead_id, count(*) AS approx_rows, ceil(count(*) / 100)::BIGINT AS approx_pages,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM activities WHERE lead_id <> '' GROUP BY lead_id QUALIFY approx_rows >= 0.0015 * total_rows
"""
