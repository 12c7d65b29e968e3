"""DuckDB SQL that computes the expected results of the planning queries."""

from landfall.queries.shared_sql import LEAD_UPDATES_CTE, days, instant, utc_day


def _parse_setting(column: str, default: str, pattern: str, sql_type: str) -> str:
    return f"""CASE WHEN coalesce({column}, '') = '' THEN {default}
        WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS {sql_type}) END"""


_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER = "-?[0-9]{1,9}"
_RUNS_CTE = f"""runs AS (
    SELECT run_id, org_id, output_path, lead_limit AS limit_text, {utc_day("started_at")} AS run_day,
           {_parse_setting("start_date", "run_day - 1", _DATE, "DATE")} AS start_day,
           {_parse_setting("end_date", "run_day", _DATE, "DATE")} AS end_day,
           {_parse_setting("page_size", "200", _NUMBER, "INTEGER")} AS page_size,
           {_parse_setting("max_pages", "500", _NUMBER, "INTEGER")} AS max_pages,
           {_parse_setting("lead_limit", "0", _NUMBER, "INTEGER")} AS lead_limit,
           {_parse_setting("fetch_lead_details", "false", "true|false", "BOOLEAN")} AS with_details,
           {_parse_setting("output_format", "'parquet'", "parquet|json", "VARCHAR")} AS output_format
    FROM ingest_runs)"""

RUN_SETTINGS_VALIDATION = f"""
WITH {_RUNS_CTE},
checked AS (
    SELECT *, CASE WHEN start_day IS NULL THEN 'start_date' WHEN end_day IS NULL THEN 'end_date'
                   WHEN page_size IS NULL THEN 'page_size' WHEN coalesce(max_pages, 0) <= 0 THEN 'max_pages'
                   WHEN lead_limit IS NULL THEN 'lead_limit' WHEN with_details IS NULL THEN 'fetch_lead_details'
                   WHEN output_format IS NULL THEN 'output_format' END AS bad_setting
    FROM runs)
SELECT run_id, bad_setting, start_day, end_day, least(greatest(page_size, 1), 200) AS search_limit,
       least(greatest(page_size, 1), 100) AS activity_limit, max_pages, lead_limit, with_details, output_format,
       rtrim(nullif(output_path, ''), '/') || '/activities/' AS activities_path
FROM checked WHERE bad_setting IS NULL
UNION ALL BY NAME
SELECT run_id, bad_setting FROM checked WHERE bad_setting IS NOT NULL
"""

RUN_COVERAGE_GAPS = f"""
WITH {_RUNS_CTE},
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY org_id ORDER BY day)::INTEGER AS stretch
    FROM (SELECT org_id, {days("DATE '2025-08-01'", "DATE '2025-08-23'")} AS day FROM orgs) o
    WHERE NOT EXISTS (FROM runs
                      WHERE org_id = o.org_id AND day BETWEEN start_day AND end_day AND day < run_day
                        AND output_format IS NOT NULL AND coalesce(limit_text, '') IN ('', '0')))
SELECT org_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS n_days
FROM missed GROUP BY org_id, stretch
"""

REQUEST_BUDGET = f"""
WITH {_RUNS_CTE}, {LEAD_UPDATES_CTE},
hits AS (
    SELECT run_id, save_day, lead_id
    FROM (SELECT run_id, org_id, {days("start_day", "end_day")} AS save_day FROM runs)
    LEFT JOIN saves USING (org_id, save_day)),
per_day AS (SELECT run_id, count(lead_id) AS n FROM hits GROUP BY run_id, save_day),
per_lead AS (
    SELECT run_id, count(DISTINCT id) AS n
    FROM (SELECT DISTINCT run_id, lead_id FROM hits WHERE lead_id IS NOT NULL) LEFT JOIN activities USING (lead_id)
    GROUP BY run_id, lead_id)
SELECT run_id, (SELECT count(*) FROM per_lead WHERE run_id = r.run_id) AS n_leads,
       (SELECT coalesce(sum(n), 0) FROM per_lead WHERE run_id = r.run_id)::BIGINT AS n_activities,
       (SELECT coalesce(sum(greatest(1, ceil(n / 200))), 0) FROM per_day WHERE run_id = r.run_id)::BIGINT
           AS search_requests,
       (SELECT coalesce(sum(greatest(1, ceil(n / 100))), 0) FROM per_lead WHERE run_id = r.run_id)::BIGINT
           AS activity_requests
FROM runs r WHERE start_day IS NOT NULL AND end_day IS NOT NULL
"""

LEAD_WORKLIST = f"""
WITH {LEAD_UPDATES_CTE}
SELECT *, row_number() OVER (ORDER BY first_day, first_update_id) AS lead_no, lead_no % 100 = 0 AS is_progress_mark
FROM (SELECT lead_id, save_day AS first_day, update_id AS first_update_id,
             count(*) OVER (PARTITION BY lead_id) AS n_hits
      FROM saves WHERE save_day BETWEEN '2025-08-01' AND '2025-08-24'
      QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY save_day, update_id) = 1)
"""

LEADS_UPDATED_LOCAL_WINDOW = f"""
WITH {LEAD_UPDATES_CTE}
SELECT org_id, (date_updated AT TIME ZONE coalesce(zones.name, 'UTC'))::DATE AS local_day, lead_id,
       count(*) AS n_updates, max(date_updated) AS last_updated
FROM saves LEFT JOIN orgs USING (org_id) LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
WHERE local_day BETWEEN '2025-08-23' AND '2025-08-24'
GROUP BY ALL
"""

CAPPED_SEARCH_SLICES = f"""
WITH {LEAD_UPDATES_CTE}
SELECT org_id, save_day AS search_day, count(*) AS n_hits, count(*) FILTER (is_kept) AS n_kept,
       count(DISTINCT lead_id) FILTER (is_kept) AS n_leads_kept,
       count(DISTINCT lead_id) - n_leads_kept AS n_leads_lost,
       max(update_id) FILTER (is_kept) AS last_update_id, NOT bool_and(is_kept) AS truncated
FROM (SELECT *, row_number() OVER (PARTITION BY org_id, save_day ORDER BY update_id) <= 10 AS is_kept FROM saves)
GROUP BY org_id, save_day
"""

WINDOW_VS_EVENT_COVERAGE = f"""
WITH {LEAD_UPDATES_CTE},
searched AS (SELECT DISTINCT org_id, save_day AS check_day, lead_id, 1 AS in_window FROM saves),
published AS (
    SELECT DISTINCT org_id, {utc_day("published_at")} AS check_day, lead_id, 1 AS in_events
    FROM change_events WHERE lead_id <> '')
SELECT org_id, check_day, count(in_window + in_events) AS n_both, count(in_window) - n_both AS n_window_only,
       count(in_events) - n_both AS n_event_only, n_both / count(*) AS agreement
FROM searched FULL JOIN published USING (org_id, check_day, lead_id)
WHERE check_day BETWEEN '2025-08-01' AND '2025-08-24'
GROUP BY org_id, check_day
"""

LEAD_CONDITION_FILTER = f"""
SELECT id, org_id, status_label, lead_source, date_created, date_updated
FROM leads
WHERE {utc_day(instant("date_updated"))} BETWEEN '2025-08-01' AND '2025-08-24'
  AND status_label IS DISTINCT FROM 'Lost'
  AND (lead_source IS DISTINCT FROM 'list' OR {instant("date_created")} >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
"""
