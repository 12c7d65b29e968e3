"""DuckDB reference SQL for the file and partition queries."""

from landfall.queries.shared_sql import (
    LANDED_UNION_CTE,
    INGEST_METADATA_COLUMNS,
    field,
    select_rows_with_id,
    is_object,
    utc_day,
)

EXTERNAL_TABLE_QUERY = f"""
SELECT ingest_date, {field("payload", "_type")} AS _type, count(*) AS n_rows,
       count(DISTINCT {field("payload", "lead_id")}) AS n_leads,
       count(*) FILTER (coalesce({field("payload", "activity_at")}, '') = '') AS n_without_time
FROM landed_activities
WHERE {is_object("payload")} AND ingest_date BETWEEN '2025-08-18' AND '2025-08-24'
GROUP BY 1, 2
"""

PARTITION_DISCOVERY = """
SELECT ingest_date, 'ingest_date=' || ingest_date AS partition_name,
       if(ingest_date <= '2025-08-17', 1, 2) AS found_in_round, count(*) AS n_rows
FROM landed_leads GROUP BY ingest_date
"""

LAND_JSON_ROUND_TRIP = f"""
SELECT DISTINCT id, lead_id, activity_at, duration, note, envelope.subject, len(attachments)::INTEGER AS n_attachments,
       list_sum(list_transform(attachments, lambda file: file.size_bytes))::BIGINT AS attachment_bytes, {INGEST_METADATA_COLUMNS}
FROM activities
"""


def _cast_to_double(name: str) -> str:
    return f"""CASE WHEN json_type(payload, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({name}, '-?[0-9]+([.][0-9]+)?') THEN {name}::DOUBLE END AS {name}"""


READ_DRIFTING_BATCHES = f"""
SELECT org_id, ingest_date, id, _type, {_cast_to_double("duration")}, {_cast_to_double("cost")},
       CASE pinned WHEN 'true' THEN true WHEN 'false' THEN false END AS pinned
FROM {select_rows_with_id("landed_activities", "_type", "duration", "cost", "pinned")}
"""

INGEST_DATE_REPAIR = f"""
WITH moves AS (SELECT ingest_date AS filed, {utc_day("ingest_ts_utc")} AS due FROM landed_activities)
SELECT ingest_date, coalesce(n_before, 0) AS n_before, coalesce(n_out, 0) AS n_moved_out,
       coalesce(n_in, 0) AS n_moved_in, coalesce(n_after, 0) AS n_after
FROM (SELECT filed AS ingest_date, count(*) AS n_before, count(*) FILTER (filed <> due) AS n_out FROM moves GROUP BY 1)
FULL JOIN (SELECT due AS ingest_date, count(*) AS n_after, count(*) FILTER (filed <> due) AS n_in FROM moves GROUP BY 1)
    USING (ingest_date)
"""

PURGE_DELETED_LEADS = f"""
WITH {LANDED_UNION_CTE},
deleted AS (
    SELECT org_id, object_id AS lead FROM change_events WHERE object_type = 'lead'
    QUALIFY row_number() OVER (PARTITION BY org_id, object_id ORDER BY occurred_at DESC, event_id DESC) = 1
        AND event_action = 'deleted'),
named AS (
    SELECT *, if(dataset = 'leads', {field("payload", "id")}, {field("payload", "lead_id")}) AS lead FROM landed)
SELECT dataset, ingest_date, count(*) AS n_before, count(deleted.lead) AS n_removed, n_before - n_removed AS n_after
FROM named LEFT JOIN deleted USING (org_id, lead) GROUP BY dataset, ingest_date
"""

EXPIRE_SUPERSEDED_LANDINGS = f"""
WITH {LANDED_UNION_CTE},
judged AS (
    SELECT *, id IS NOT NULL AND ingest_date < '2025-08-18'
              AND ingest_ts_utc < max(ingest_ts_utc) OVER (PARTITION BY dataset, org_id, id) AS goes
    FROM (SELECT *, nullif({field("payload", "id")}, '') AS id FROM landed))
SELECT dataset, ingest_date, count(*) AS n_before, count(*) FILTER (goes) AS n_removed, n_before - n_removed AS n_after,
       count(DISTINCT (org_id, id)) FILTER (id IS NOT NULL AND NOT goes) AS n_records
FROM judged GROUP BY dataset, ingest_date
"""
