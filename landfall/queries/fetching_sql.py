"""DuckDB reference SQL for the request log queries."""

from landfall.queries.shared_sql import (
    FINAL_RESPONSES_CTE,
    LANDED_LEAD_ID,
    RECEIVED_RECORDS_CTE,
    TIME_CURSOR,
    TIMED_ACTIVITIES_CTE,
    json_object_or_null,
    chains,
    days,
    instant,
)

REQUEST_RETRY_OUTCOMES = f"""
WITH {FINAL_RESPONSES_CTE}
SELECT org_id, endpoint, request_key, request_cursor, n_attempts, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN is_retryable THEN 'exhausted' WHEN status >= 400 THEN 'rejected'
            WHEN page IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
       (pow(2, n_attempts - 1) - 1) / 2 AS backoff_s, error_head
FROM answers
"""

PAGE_ENVELOPES = f"""
SELECT org_id, endpoint, request_key, request_cursor, attempt,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 429 OR status >= 500 THEN 'retryable'
            WHEN status >= 400 THEN 'fatal' WHEN page IS NULL THEN 'malformed' ELSE 'ok' END AS response_class,
       len(json_extract(page, '$.data[*]'))::INTEGER AS n_records,
       CASE WHEN page IS NOT NULL THEN coalesce((page -> 'has_more')::VARCHAR = 'true', false) END AS has_more,
       nullif(page ->> 'cursor', '') AS next_cursor
FROM (SELECT DISTINCT *, CASE WHEN status < 400 THEN {json_object_or_null("body")} END AS page
      FROM api_responses WHERE endpoint IN ('search', 'activity'))
"""

SEARCH_CURSOR_SCAN = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("search", 500)}
SELECT org_id, request_key AS search_key, n_pages, n_records, last_cursor,
       if(ending IN ('complete', 'truncated'), ending, 'broken') AS ending
FROM search_chains
"""

SEARCH_DAY_STATS = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("search", 500)},
searches AS (SELECT org_id, ({days("DATE '2025-08-01'", "DATE '2025-08-24'")})::VARCHAR AS request_key FROM orgs),
hits AS (
    SELECT org_id, request_key, row_number() OVER (PARTITION BY org_id, item ->> 'id' ORDER BY request_key) AS nth
    FROM search_records JOIN searches USING (org_id, request_key)
    WHERE (item ->> '__object_type') = 'lead' AND (item ->> 'id') <> ''),
daily AS (
    SELECT org_id, request_key, count(nth) AS n_hits, count(*) FILTER (nth = 1) AS n_new_leads
    FROM searches LEFT JOIN hits USING (org_id, request_key) GROUP BY ALL)
SELECT org_id, request_key::DATE AS search_day, coalesce(n_pages, 0) AS n_pages, n_hits,
       sum(n_hits) OVER (PARTITION BY org_id ORDER BY request_key)::BIGINT AS running_hits, n_new_leads
FROM daily LEFT JOIN search_chains USING (org_id, request_key)
"""

ACTIVITY_KEYSET_SCAN = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("activity")}
SELECT org_id, request_key AS requested_lead, page_no, pos, item ->> 'id' AS id, item ->> 'activity_at' AS activity_at
FROM activity_records
"""

NEXT_PAGE_REQUESTS = f"""
WITH {FINAL_RESPONSES_CTE}
SELECT org_id, request_key, request_cursor, next_cursor,
       replace('lead_id=' || url_encode(request_key) || '&limit=100&activity_at__lt=' || url_encode(next_cursor),
               '%20', '+') AS query_string,
       EXISTS (FROM api_responses r
               WHERE r.org_id = p.org_id AND r.endpoint = p.endpoint AND r.request_key = p.request_key
                 AND r.request_cursor = p.next_cursor) AS was_sent
FROM (SELECT *, nullif({TIME_CURSOR}, '') AS next_cursor FROM answers WHERE endpoint = 'activity' AND has_more) p
"""

LEAD_ID_BACKFILL = f"""
WITH {FINAL_RESPONSES_CTE}, {RECEIVED_RECORDS_CTE}
SELECT org_id, request_key, request_cursor, pos, item ->> 'id' AS id, {LANDED_LEAD_ID} AS lead_id,
       CASE WHEN NOT json_exists(item, 'lead_id') THEN 'absent' WHEN lead_id IS NULL THEN 'unset'
            WHEN lead_id = '' THEN 'empty' WHEN lead_id = request_key THEN 'same' ELSE 'other' END AS link
FROM received
"""

LEAD_LOOKUP_CONTACTS = f"""
WITH {FINAL_RESPONSES_CTE},
documents AS (
    SELECT org_id, request_key, page, json_extract(page, '$.contacts[*]') AS contacts
    FROM answers WHERE endpoint = 'lead' AND request_cursor = '' AND page IS NOT NULL),
contacts AS (
    SELECT org_id, request_key, generate_subscripts(contacts, 1)::INTEGER - 1 AS pos, unnest(contacts) AS contact
    FROM documents)
SELECT org_id, request_key AS requested_lead, page ->> 'display_name' AS display_name, pos,
       contact ->> 'id' AS contact_id, contact ->> 'full_name' AS full_name,
       CASE WHEN json_type(contact, 'emails') = 'ARRAY' THEN json_array_length(contact, 'emails')::INTEGER END
           AS n_emails
FROM documents LEFT JOIN contacts USING (org_id, request_key)
"""

FAILED_LEAD_ERRORS = f"""
WITH RECURSIVE {FINAL_RESPONSES_CTE}, {chains("activity")},
stops AS (
    SELECT org_id, request_key, n_pages, n_records, next_cursor AS request_cursor,
           if(ending = 'complete', 'lead', 'activity') AS endpoint,
           if(ending = 'complete', 'request_failed', ending) AS reason
    FROM activity_chains)
SELECT org_id, request_key AS lead_id, if(endpoint = 'lead', 'leads', 'activities') AS dataset, reason,
       n_pages AS pages_kept, n_records AS records_kept,
       CASE WHEN reason = 'request_failed' THEN status END AS status,
       CASE WHEN reason = 'request_failed' THEN coalesce(n_attempts, 0) END AS n_attempts, error_head
FROM stops LEFT JOIN answers USING (org_id, endpoint, request_key, request_cursor)
WHERE endpoint = 'activity' OR page IS NULL
"""

KEYSET_TIE_LOSS = f"""
WITH {FINAL_RESPONSES_CTE}, {RECEIVED_RECORDS_CTE}, {TIMED_ACTIVITIES_CTE}
SELECT id, lead_id, activity_time AS cursor_time
FROM timed
WHERE EXISTS (FROM answers
              WHERE endpoint = 'activity' AND page IS NOT NULL AND request_key = lead_id
                AND {instant("request_cursor")} = activity_time)
  AND NOT EXISTS (FROM received WHERE request_key = lead_id AND (item ->> 'id') = id)
"""
