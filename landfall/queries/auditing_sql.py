"""DuckDB SQL for the expected results of the auditing queries."""

from landfall.queries.shared_sql import (
    FINAL_RESPONSES_CTE,
    LANDED_UNION_CTE,
    RECEIVED_RECORDS_CTE,
    json_object_or_null,
    field,
    select_rows_with_id,
    instant,
    is_object,
    json_type,
    utc_day,
)

INFER_ACTIVITY_SCHEMA = f"""
WITH {FINAL_RESPONSES_CTE}, {RECEIVED_RECORDS_CTE},
fields AS (
    SELECT f.key AS field_name, nullif({json_type("f.value")}, 'null') AS kind, nullif(f.value::VARCHAR, 'null') AS raw
    FROM received, json_each({json_object_or_null("item")}) f)
SELECT field_name,
       CASE WHEN bool_and(kind = 'integer') AND count(try_cast(raw AS BIGINT)) = count(raw) THEN 'bigint'
            WHEN bool_and(kind = 'integer') AND max(len(ltrim(raw, '-'))) <= 38 THEN 'decimal'
            WHEN bool_and(kind IN ('integer', 'fraction')) THEN 'double' WHEN bool_and(kind = 'boolean') THEN 'boolean'
            WHEN bool_and(kind = 'object') THEN 'struct' WHEN bool_and(kind = 'array') THEN 'array'
            ELSE 'string' END AS column_kind,
       count(*) AS n_present, count(kind) AS n_filled
FROM fields GROUP BY field_name HAVING bool_and(raw = '{{}}') IS NOT TRUE
"""

_LANDED_FIELDS_CTE = f"""{LANDED_UNION_CTE},
fields AS (
    SELECT dataset, org_id, ingest_date, f.key AS field_name, {json_type("f.value")} AS kind, f.value::VARCHAR AS raw
    FROM landed, json_each({json_object_or_null("payload")}) f)"""

SCHEMA_DRIFT_REPORT = f"""
WITH {_LANDED_FIELDS_CTE}
SELECT *, CASE lag(json_types) OVER (PARTITION BY dataset, field_name ORDER BY ingest_date) = json_types
          WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'first' END AS drift
FROM (SELECT dataset, ingest_date, field_name, count(*) AS n_present, count(*) FILTER (kind = 'null') AS n_null,
             coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), '') AS json_types
      FROM fields GROUP BY ALL)
"""

FIELD_SPEC_VIOLATIONS = f"""
WITH {_LANDED_FIELDS_CTE},
violations AS (
    SELECT dataset, org_id, ingest_date, '' AS field_name, 'not_json' AS violation
    FROM landed WHERE NOT {is_object("payload")}
    UNION ALL
    SELECT dataset, org_id, ingest_date, field_name, 'missing'
    FROM landed JOIN field_specs USING (dataset)
    WHERE is_required AND {is_object("payload")} AND coalesce({json_object_or_null("payload")} ->> field_name, '') = ''
    UNION ALL
    SELECT dataset, org_id, ingest_date, field_name, if(field_type IS NULL, 'undeclared', 'wrong_type')
    FROM fields LEFT JOIN field_specs USING (dataset, field_name)
    WHERE field_type IS NULL
       OR NOT (kind IN ('null', field_type) OR (kind, field_type) = ('integer', 'fraction')
               OR is_required AND raw = '""'))
SELECT dataset, field_name, violation, count(*) AS n_rows, count(DISTINCT org_id) AS n_orgs,
       min(ingest_date) AS first_date, max(ingest_date) AS last_date
FROM violations GROUP BY ALL
"""

BATCH_WRITE_COUNTS = f"""
WITH {LANDED_UNION_CTE}
SELECT *, (row_number() OVER writes)::INTEGER AS batch_no, (sum(n_rows) OVER writes)::BIGINT AS running_rows,
       epoch_us(ingest_ts_utc) - epoch_us(lag(ingest_ts_utc) OVER writes) AS gap_us
FROM (SELECT dataset, org_id, ingest_ts_utc, count(*) AS n_rows FROM landed GROUP BY ALL)
WINDOW writes AS (PARTITION BY dataset, org_id ORDER BY ingest_ts_utc)
"""

RELANDING_OVERHEAD = f"""
SELECT org_id, {utc_day("ingest_ts_utc")} AS landing_day, count(*) AS n_rows,
       count(*) FILTER (of_activity = 1) AS n_new,
       count(*) FILTER (of_version = 1) - n_new AS n_changed, count(*) FILTER (of_version > 1) AS n_repeated,
       sum(strlen(payload))::BIGINT AS payload_bytes,
       sum(if(of_version > 1, strlen(payload), 0))::BIGINT AS repeated_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY org_id, id ORDER BY ingest_ts_utc) AS of_activity,
             row_number() OVER (PARTITION BY org_id, payload ORDER BY ingest_ts_utc) AS of_version
      FROM {select_rows_with_id("landed_activities")})
GROUP BY 1, 2
"""

_LANDED_ACTIVITIES_CTE = f"seen AS MATERIALIZED (FROM {select_rows_with_id('landed_activities', 'lead_id')} WHERE lead_id <> '')"

VANISHED_ACTIVITIES = f"""
WITH {_LANDED_ACTIVITIES_CTE}
SELECT org_id, lead_id, id, last_seen, min(ingest_ts_utc) AS missing_since, count(*) AS n_missed
FROM (SELECT org_id, lead_id, id, max(ingest_ts_utc) AS last_seen FROM seen GROUP BY ALL)
JOIN (SELECT DISTINCT org_id, lead_id, ingest_ts_utc FROM seen) USING (org_id, lead_id)
WHERE ingest_ts_utc > last_seen GROUP BY ALL
"""

DATASET_DISAGREEMENTS = f"""
WITH {LANDED_UNION_CTE},
named AS (
    SELECT *, if(dataset = 'leads', {field("payload", "id")}, {field("payload", "lead_id")}) AS lead_id
    FROM landed WHERE lead_id <> '')
SELECT org_id, {utc_day("ingest_ts_utc")} AS landing_day, lead_id,
       if(min(dataset) = 'leads', 'no_activities', 'no_document') AS problem, count(*) AS n_rows
FROM named WHERE org_id IN (SELECT org_id FROM named WHERE dataset = 'leads')
GROUP BY 1, 2, 3 HAVING count(DISTINCT dataset) = 1
"""

LANDING_GAP_REPAIR = f"""
WITH {_LANDED_ACTIVITIES_CTE}
SELECT lead_id, last_landed, count(*) AS n_due, count(*) FILTER (id NOT IN (SELECT id FROM seen)) AS n_appended
FROM (SELECT DISTINCT id, lead_id, date_created FROM activities)
JOIN (SELECT lead_id, max(ingest_ts_utc) AS last_landed FROM seen GROUP BY ALL) USING (lead_id)
WHERE {instant("date_created")} <= last_landed GROUP BY lead_id, last_landed
"""
