"""DuckDB SQL fragments shared by the expected-result queries. All are independent of the session time zone."""

from __future__ import annotations


def is_object(expr: str) -> str:
    return f"coalesce(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' END, false)"


def json_object_or_null(expr: str) -> str:
    return f"(CASE WHEN {is_object(expr)} THEN {expr} END)"


def field(expr: str, field_name: str) -> str:
    return f"({json_object_or_null(expr)} ->> '{field_name}')"


def json_type(expr: str) -> str:
    return f"""CASE json_type({expr})
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
        ELSE if(regexp_full_match({expr}::VARCHAR, '-?[0-9]+'), 'integer', 'fraction') END"""


def instant(expr: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN try_cast({expr} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN try_cast({expr} AS TIMESTAMPTZ) END"""


def utc_day(timestamp: str) -> str:
    return f"(({timestamp}) AT TIME ZONE 'UTC')::DATE"


def days(start_date: str, end_date: str) -> str:
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


ACTIVITY_TIME = instant("coalesce(nullif(activity_at, ''), date_created)")
INGEST_METADATA_COLUMNS = "TIMESTAMPTZ '2025-08-24 23:59:59+00' AS ingest_ts_utc, DATE '2025-08-24' AS ingest_date"

TIMED_ACTIVITIES_CTE = f"timed AS (SELECT *, {ACTIVITY_TIME} AS activity_time FROM (SELECT DISTINCT * FROM activities))"

LEAD_UPDATES_CTE = f"""saves AS (
    SELECT DISTINCT update_id, org_id, id AS lead_id, date_updated, {utc_day("date_updated")} AS save_day
    FROM object_updates WHERE __object_type = 'lead' AND id <> '' AND date_updated IS NOT NULL)"""

LANDED_UNION_CTE = """landed AS (
    SELECT 'activities' AS dataset, * FROM landed_activities UNION ALL SELECT 'leads', * FROM landed_leads)"""


def select_rows_with_id(table: str, *field_names: str) -> str:
    """Build a subquery of landed rows with a non-empty id, extracting `id` and `field_names` from the payload."""
    projections = ", ".join(
        f"{field('payload', name)} AS {name}" for name in ("id", *field_names)
    )
    return f"(SELECT * FROM (SELECT *, {projections} FROM {table}) WHERE id <> '')"


def qualify_latest(partition_keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY ingest_ts_utc DESC, payload DESC) = 1"


# The final response to each request; `page` and `records` are null unless it succeeded.
FINAL_RESPONSES_CTE = f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY org_id, endpoint, request_key, request_cursor ORDER BY attempt) AS nth,
           coalesce(status = 429 OR status >= 500, false) AS is_retryable
    FROM (SELECT DISTINCT * FROM api_responses)),
last_read AS (
    SELECT *, CASE WHEN status < 400 THEN {json_object_or_null("body")} END AS page
    FROM numbered WHERE nth <= 7
    WINDOW request AS (PARTITION BY org_id, endpoint, request_key, request_cursor)
    QUALIFY nth = coalesce(min(nth) FILTER (NOT is_retryable) OVER request, max(nth) OVER request)),
answers AS MATERIALIZED (
    SELECT *, nth::INTEGER AS n_attempts, json_extract(page, '$.data[*]') AS records,
           coalesce((page -> 'has_more')::VARCHAR = 'true' AND len(records) > 0, false) AS has_more,
           CASE WHEN page IS NULL THEN encode(body)[1:200] END AS error_head
    FROM last_read)"""

UNLIMITED_PAGES = 2_000_000_000
TIME_CURSOR = "coalesce(nullif(records[-1] ->> 'activity_at', ''), records[-1] ->> 'date_created', '')"

# Next-page cursor per endpoint, given the cumulative record count `received`; null when pagination is complete.
_NEXT_CURSOR = {
    "search": "nullif(page ->> 'cursor', '')",
    "activity": f"CASE WHEN has_more THEN {TIME_CURSOR} END",
    "opportunity": "CASE WHEN has_more THEN ({received})::VARCHAR END",
}
_HAS_HIT_WITHOUT_ID = """endpoint = 'search' AND len(list_filter(records,
    lambda hit: (hit ->> '__object_type') = 'lead' AND coalesce(hit ->> 'id', '') = '')) > 0"""


def chains(endpoint: str, max_pages: int = UNLIMITED_PAGES) -> str:
    """Build CTEs that traverse an endpoint's pagination chains into `<endpoint>_chains` and `<endpoint>_records`."""
    next_cursor = _NEXT_CURSOR[endpoint].format
    return f"""
{endpoint}_pages AS MATERIALIZED (SELECT * FROM answers WHERE endpoint = '{endpoint}' AND page IS NOT NULL),
{endpoint}_walk AS (
    SELECT org_id, request_key, request_cursor, 0 AS page_no, [request_cursor] AS used, len(records) AS received,
           {next_cursor(received="len(records)")} AS wanted, {_HAS_HIT_WITHOUT_ID} AS has_blank_hit
    FROM {endpoint}_pages WHERE request_cursor = ''
    UNION ALL
    SELECT p.org_id, p.request_key, p.request_cursor, page_no + 1, list_append(used, p.request_cursor),
           received + len(records), {next_cursor(received="received + len(records)")}, {_HAS_HIT_WITHOUT_ID}
    FROM {endpoint}_walk w
    JOIN {endpoint}_pages p ON (p.org_id, p.request_key, p.request_cursor) = (w.org_id, w.request_key, w.wanted)
    WHERE NOT has_blank_hit AND NOT list_contains(used, wanted) AND page_no + 1 < {max_pages}),
{endpoint}_chains AS (
    SELECT org_id, request_key, coalesce(page_no + 1, 0) AS n_pages, coalesce(received, 0) AS n_records,
           request_cursor AS last_cursor, coalesce(wanted, '') AS next_cursor,
           CASE WHEN page_no IS NULL THEN 'request_failed' WHEN has_blank_hit THEN 'blank_id'
                WHEN wanted IS NULL THEN 'complete' WHEN wanted = '' THEN 'no_cursor'
                WHEN list_contains(used, wanted) THEN 'stuck_cursor'
                WHEN page_no + 1 = {max_pages} THEN 'truncated' ELSE 'request_failed' END AS ending
    FROM (SELECT DISTINCT org_id, request_key FROM answers WHERE endpoint = '{endpoint}')
    LEFT JOIN (SELECT * FROM {endpoint}_walk QUALIFY page_no = max(page_no) OVER (PARTITION BY org_id, request_key))
        USING (org_id, request_key)),
{endpoint}_records AS (
    SELECT org_id, request_key, page_no, generate_subscripts(records, 1)::INTEGER - 1 AS pos, unnest(records) AS item
    FROM {endpoint}_walk JOIN {endpoint}_pages USING (org_id, request_key, request_cursor))"""


# Records from all successful activity requests, including pages that no pagination chain reaches.
RECEIVED_RECORDS_CTE = """received AS (
    SELECT org_id, request_key, request_cursor, generate_subscripts(records, 1)::INTEGER - 1 AS pos,
           unnest(records) AS item
    FROM answers WHERE endpoint = 'activity')"""

LANDED_LEAD_ID = "if(json_exists(item, 'lead_id'), item ->> 'lead_id', request_key)"
