"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from landfall.queries.planning_sql import RUN_SETTINGS_VALIDATION
from landfall.queries.shared_sql import (
    UNLIMITED_PAGES,
    FINAL_RESPONSES_CTE,
    LANDED_LEAD_ID,
    LEAD_UPDATES_CTE,
    INGEST_METADATA_COLUMNS,
    chains,
    days,
    instant,
)

_AUTHORISED_ORGS_CTE = """authorised AS (
    SELECT org_id FROM answers WHERE endpoint = 'me' AND request_key = '' AND request_cursor = '' AND status = 200)"""
_VALID_LEADS_CTE = """sound AS (
    SELECT org_id, request_key FROM activity_chains JOIN answers USING (org_id, request_key)
    WHERE ending = 'complete' AND endpoint = 'lead' AND request_cursor = '' AND page IS NOT NULL)"""


def _build_replay_ctes(start_date: str, end_date: str, max_pages: int = 500) -> str:
    """Build the CTEs for a date window's `selected` leads, their activity `histories` and their `documents`."""
    return f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("search", max_pages)}, {chains("activity")}, {_AUTHORISED_ORGS_CTE},
searches AS (
    SELECT org_id, ({days(f"DATE '{start_date}'", f"DATE '{end_date}'")})::VARCHAR AS request_key FROM authorised),
searched AS (
    SELECT org_id FROM searches LEFT JOIN search_chains USING (org_id, request_key)
    GROUP BY org_id HAVING bool_and(coalesce(ending IN ('complete', 'truncated'), false))),
selected AS (
    SELECT org_id, item ->> 'id' AS lead, count(*) AS n_hits, min((request_key, page_no, pos)) AS first_seen
    FROM search_records JOIN searches USING (org_id, request_key) JOIN searched USING (org_id)
    WHERE (item ->> '__object_type') = 'lead' GROUP BY ALL),
requested AS (SELECT org_id, lead AS request_key FROM selected),
histories AS (SELECT * FROM activity_records JOIN requested USING (org_id, request_key)),
documents AS (
    SELECT org_id, request_key, page FROM requested
    JOIN activity_chains USING (org_id, request_key) JOIN answers USING (org_id, request_key)
    WHERE ending = 'complete' AND endpoint = 'lead' AND request_cursor = '' AND page IS NOT NULL)"""


INGEST_WINDOW_ACTIVITIES = f"""{_build_replay_ctes("2025-08-23", "2025-08-24")}
SELECT org_id, item ->> 'id' AS id, {LANDED_LEAD_ID} AS lead_id, item ->> '_type' AS _type,
       item ->> 'activity_at' AS activity_at, item ->> 'date_created' AS date_created, {INGEST_METADATA_COLUMNS}
FROM histories
"""

INGEST_WINDOW_LEAD_DETAILS = f"""{_build_replay_ctes("2025-08-23", "2025-08-24")}
SELECT org_id, page ->> 'id' AS id, page ->> 'display_name' AS display_name, page ->> 'status_label' AS status_label,
       page ->> 'date_updated' AS date_updated,
       CASE WHEN json_type(page, 'contacts') = 'ARRAY' THEN json_array_length(page, 'contacts')::INTEGER END
           AS n_contacts,
       {INGEST_METADATA_COLUMNS}
FROM documents
"""

INGEST_DEFAULT_WINDOW_JSON = f"""{_build_replay_ctes("2025-08-19", "2025-08-20")}
SELECT org_id, {LANDED_LEAD_ID} AS lead_id, item ->> '_type' AS _type, count(*) AS n_activities,
       DATE '2025-08-20' AS ingest_date
FROM histories GROUP BY 1, 2, 3
"""

INGEST_TRIAL_RUN = f"""{_build_replay_ctes("2025-08-01", "2025-08-24")}
SELECT org_id, lead AS lead_id, row_number() OVER (PARTITION BY org_id ORDER BY first_seen)::INTEGER AS lead_no,
       (SELECT count(*) FROM histories h WHERE h.org_id = s.org_id AND h.request_key = s.lead) AS n_activities
FROM selected s QUALIFY lead_no <= 100
"""

INGEST_BACKFILL_RESUME = f"""{_build_replay_ctes("2025-08-01", "2025-08-24")}
SELECT org_id, dataset, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (SELECT org_id, 'activities' AS dataset, item ->> 'id' AS id FROM histories
      UNION ALL SELECT org_id, 'leads', page ->> 'id' FROM documents)
GROUP BY ALL
"""

INGEST_RUN_REPORT = f"""{_build_replay_ctes("2025-08-23", "2025-08-24")}
SELECT *, n_leads - n_documents AS n_failed_leads FROM (
    SELECT org_id,
           CASE WHEN org_id IN (FROM searched) THEN 'done' WHEN org_id IN (FROM authorised) THEN 'search_failed'
                ELSE 'auth_failed' END AS outcome,
           (SELECT coalesce(sum(n_hits), 0)::BIGINT FROM selected WHERE org_id = o.org_id) AS n_hits,
           (SELECT count(*) FROM selected WHERE org_id = o.org_id) AS n_leads,
           (SELECT count(*) FROM histories WHERE org_id = o.org_id) AS n_activities,
           (SELECT count(*) FROM documents WHERE org_id = o.org_id) AS n_documents
    FROM orgs o)
"""

INGEST_NEW_ENDPOINT = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("opportunity")}
SELECT org_id, item ->> 'id' AS id, item ->> 'lead_id' AS lead_id, item ->> 'status_type' AS status_type,
       CASE WHEN json_type(item, 'value_cents') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> 'value_cents' AS BIGINT) END AS value_cents,
       DATE '2025-08-24' AS ingest_date
FROM opportunity_records
WHERE request_key = '' AND org_id IN (
    SELECT org_id FROM answers WHERE endpoint = 'me' AND request_key = '' AND request_cursor = '' AND status = 200)
"""

MULTI_RUN_INGEST = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("search")}, {chains("activity")}, {_AUTHORISED_ORGS_CTE}, {_VALID_LEADS_CTE},
settled AS (SELECT v.*, org_id FROM ({RUN_SETTINGS_VALIDATION}) v JOIN ingest_runs USING (run_id)),
run_days AS (SELECT run_id, org_id, max_pages, ({days("start_day", "end_day")})::VARCHAR AS request_key FROM settled),
last_pages AS (
    SELECT run_id, CASE WHEN page_no IS NULL OR has_blank_hit THEN 'search_failed' WHEN wanted IS NULL THEN NULL
                        WHEN list_contains(used, wanted) OR page_no + 1 < max_pages THEN 'search_failed'
                        ELSE 'truncated' END AS trouble
    FROM run_days d LEFT JOIN search_walk w
        ON (w.org_id, w.request_key) = (d.org_id, d.request_key) AND page_no < max_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, d.request_key ORDER BY page_no DESC) = 1),
outcomes AS (
    SELECT *, CASE WHEN bad_setting IS NOT NULL THEN 'invalid' WHEN org_id NOT IN (FROM authorised) THEN 'auth_failed'
                   ELSE coalesce((SELECT min(trouble) FROM last_pages WHERE run_id = s.run_id), 'done') END AS outcome
    FROM settled s),
selected AS (
    SELECT run_id, org_id, item ->> 'id' AS request_key, lead_limit
    FROM run_days d JOIN search_records USING (org_id, request_key)
    JOIN (SELECT run_id, lead_limit FROM outcomes WHERE outcome IN ('truncated', 'done')) USING (run_id)
    WHERE page_no < max_pages AND (item ->> '__object_type') = 'lead' GROUP BY 1, 2, 3, 4
    QUALIFY lead_limit <= 0
        OR row_number() OVER (PARTITION BY run_id ORDER BY min((d.request_key, page_no, pos))) <= lead_limit),
totals AS (
    SELECT run_id, count(*) AS n_leads, count(*) FILTER (ending = 'complete') AS n_unbroken,
           count(sound.org_id) AS n_sound, sum(n_records)::BIGINT AS n_records
    FROM selected LEFT JOIN activity_chains USING (org_id, request_key) LEFT JOIN sound USING (org_id, request_key)
    GROUP BY run_id)
SELECT run_id, outcome, output_format, coalesce(n_leads, 0) AS n_leads,
       coalesce(n_leads - if(with_details, n_sound, n_unbroken), 0) AS n_failed_leads,
       coalesce(n_records, 0) AS n_activities, coalesce(if(with_details, n_sound, 0), 0) AS n_documents
FROM outcomes LEFT JOIN totals USING (run_id)
"""

_UNCAPPED_RUN_CTES = _build_replay_ctes("2025-08-01", "2025-08-24", UNLIMITED_PAGES)

RETRY_FAILED_LEADS = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE.replace("api_responses", "retry_responses")}, {chains("activity")},
{_AUTHORISED_ORGS_CTE}, {_VALID_LEADS_CTE},
failed AS MATERIALIZED ({_UNCAPPED_RUN_CTES} FROM requested ANTI JOIN documents USING (org_id, request_key)),
earlier AS MATERIALIZED ({_UNCAPPED_RUN_CTES} SELECT org_id, request_key, item ->> 'id' AS id FROM histories),
by_id AS (
    SELECT org_id, request_key, id, count(*) FILTER (NOT is_retry) AS n_first, count(*) FILTER (is_retry) AS n_again
    FROM (SELECT *, false AS is_retry FROM earlier
          UNION ALL SELECT org_id, request_key, item ->> 'id', true
          FROM activity_records JOIN authorised USING (org_id))
    GROUP BY ALL),
by_lead AS (
    SELECT org_id, request_key, sum(n_first) AS n_before, sum(greatest(n_again - n_first, 0)) AS n_added,
           count(id) AS n_ids
    FROM by_id GROUP BY ALL)
SELECT org_id, request_key AS lead_id,
       CASE WHEN org_id NOT IN (FROM authorised) THEN 'auth_failed'
            WHEN ending IS DISTINCT FROM 'complete' THEN 'activities_failed'
            WHEN sound.org_id IS NULL THEN 'document_failed' ELSE 'recovered' END AS outcome,
       coalesce(n_before, 0)::BIGINT AS n_before, coalesce(n_added, 0)::BIGINT AS n_added, coalesce(n_ids, 0) AS n_ids,
       (sound.org_id IS NOT NULL AND org_id IN (FROM authorised))::BIGINT AS n_documents
FROM failed LEFT JOIN by_lead USING (org_id, request_key) LEFT JOIN activity_chains USING (org_id, request_key)
LEFT JOIN sound USING (org_id, request_key)
"""

_CAPPED_RUN_CTES = _build_replay_ctes("2025-08-01", "2025-08-24", max_pages=1)

RESUME_CUT_SEARCHES = f"""{_UNCAPPED_RUN_CTES},
whole_at_once AS ({_CAPPED_RUN_CTES}
    SELECT org_id FROM searches LEFT JOIN search_chains USING (org_id, request_key)
    GROUP BY org_id HAVING bool_and(coalesce(ending = 'complete', false))),
earlier AS MATERIALIZED ({_CAPPED_RUN_CTES} SELECT org_id, request_key FROM histories),
added AS (SELECT org_id FROM histories ANTI JOIN earlier USING (org_id, request_key))
SELECT org_id,
       CASE WHEN org_id IN (FROM searched) THEN 'done' WHEN org_id IN (FROM authorised) THEN 'search_failed'
            ELSE 'auth_failed' END AS outcome,
       (SELECT count(*) FROM earlier WHERE org_id = o.org_id) AS n_before,
       (SELECT count(*) FROM added WHERE org_id = o.org_id) AS n_added
FROM (SELECT org_id FROM api_responses EXCEPT FROM whole_at_once) o
"""


def _build_run_output_sql(run_ts: str, start_date: str, end_date: str) -> str:
    return f"""({_build_replay_ctes(start_date, end_date, UNLIMITED_PAGES)}
SELECT *, TIMESTAMPTZ '{run_ts}+00' AS ingest_ts_utc
FROM (SELECT 'activities' AS dataset, {LANDED_LEAD_ID} AS lead_id FROM histories
      UNION ALL SELECT 'leads', page ->> 'id' FROM documents))"""


BACKFILL_THEN_DAILY_INGEST = f"""
SELECT dataset, ingest_ts_utc, lead_id, (ingest_ts_utc AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS n_rows
FROM ({_build_run_output_sql("2025-08-23 06:00:00", "2025-08-01", "2025-08-22")}
      UNION ALL {_build_run_output_sql("2025-08-23 23:59:59", "2025-08-22", "2025-08-23")}
      UNION ALL SELECT 'activities', lead_id, TIMESTAMPTZ '2025-08-24 23:59:59+00'
      FROM (SELECT DISTINCT * FROM activities)
      WHERE lead_id <> '' AND lead_id IN (
          SELECT lead_id FROM change_events WHERE published_at >= TIMESTAMPTZ '2025-08-24 00:00:00+00'))
GROUP BY ALL
"""

INGEST_WINDOW_FROM_TABLES = f"""
WITH {LEAD_UPDATES_CTE}
SELECT DISTINCT id, lead_id, _type, activity_at, note, {INGEST_METADATA_COLUMNS}
FROM activities
WHERE lead_id IN (SELECT lead_id FROM saves WHERE save_day BETWEEN '2025-08-23' AND '2025-08-24')
"""

INGEST_DAILY_RERUNS = f"""
WITH {LEAD_UPDATES_CTE},
runs AS (
    SELECT ingest_date, (ingest_date + TIME '23:59:59') AT TIME ZONE 'UTC' AS run_ts
    FROM (SELECT {days("DATE '2025-08-22'", "DATE '2025-08-24'")} AS ingest_date)),
landed AS (
    SELECT DISTINCT ingest_date, lead_id, id
    FROM runs JOIN saves ON save_day >= ingest_date - 1 AND saves.date_updated <= run_ts
    JOIN activities USING (lead_id)
    WHERE coalesce({instant("date_created")} <= run_ts, true))
SELECT ingest_date, lead_id, count(*) AS n_rows, count(*) FILTER (nth = 1) AS n_new
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date) AS nth FROM landed)
GROUP BY ALL
"""

INITIAL_FULL_LOAD = """
SELECT unnest(['parquet', 'json']) AS output_format, dataset,
       CASE WHEN n > 0 THEN dataset || '/ingest_date=2025-08-24' END AS folder,
       n AS n_written, n AS n_read, coalesce(nested, 0)::BIGINT AS n_nested
FROM (SELECT 'activities' AS dataset, count(*) AS n, sum(len(attachments)) AS nested
      FROM (SELECT DISTINCT * FROM activities)
      UNION ALL SELECT 'leads', count(*), sum(len(contacts)) FROM leads)
"""

EVENT_LOG_FIRST_SLICE = """
WITH picked AS (
    SELECT user_id FROM events
    WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts >= DATE '2024-01-10' AND ts < DATE '2024-01-12'
    GROUP BY user_id ORDER BY min(event_id), user_id LIMIT 50)
SELECT event_type AS _type, count(*) AS n_activities, count(DISTINCT user_id) AS n_leads
FROM events JOIN picked USING (user_id) GROUP BY event_type
"""
