"""Test how record fields are transformed when written to the lake. All records are synthetic."""

import json
import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.lake.landing import stamp_ingest
from landfall.lake.reading import to_json_payloads
from landfall.lake.records import append_records
from landfall.queries.auditing import infer_activity_schema
from landfall.queries.ingest import ingest_window_lead_details
from landfall.queries.lake import read_drifting_batches
from landfall.sources.endpoints import ACTIVITY, LEAD
from landfall.storage import create_small_df
from tests.helpers import (
    NOON,
    attempt,
    list_data_files,
    create_data_dir,
    make_search_page,
    rows,
)


def land_raw_records(
    spark, base_path, raw_records, endpoint=ACTIVITY, output_format="parquet"
):
    records_df = create_small_df(
        spark,
        [(1, "a", text) for text in raw_records],
        "org_id long, request_key string, record string",
    )
    append_records(
        records_df.coalesce(1),
        endpoint,
        partial(stamp_ingest, instant=NOON),
        str(base_path),
        output_format,
    )
    return base_path / endpoint.dataset


def test_custom_fields_are_stored_in_one_column(spark, tmp_path):
    records = [
        {"id": f"r{n}", "lead_id": "a", f"custom.f{n}": n, "custom": {f"g{n}": "x"}}
        for n in range(5000)
    ]
    records.append({"id": "plain", "lead_id": "a", "customer": "custom"})
    landed_df = spark.read.parquet(
        str(land_raw_records(spark, tmp_path, map(json.dumps, records)))
    )
    assert [name for name in landed_df.columns if name.startswith("custom")] == [
        "custom_fields",
        "customer",
    ]
    assert rows(landed_df.filter("id = 'r7'"), F.col("custom_fields")["custom.f7"]) == [
        ("7",)
    ]
    restored = [
        json.loads(payload)
        for (payload,) in rows(to_json_payloads(landed_df), "payload")
    ]
    assert {record["id"]: record for record in restored} == {
        record["id"]: record for record in records
    }


def test_json_lines_preserve_raw_text_and_add_ingest_metadata(spark, tmp_path):
    raw_records = [
        '{"n":1.50,\n"org_id":77,"in":{"org_id":8},"ingest_date":"old","lead_id":null}',
        "{ }",
    ]
    (file,) = list_data_files(
        land_raw_records(spark, tmp_path, raw_records, output_format="json")
    )
    metadata = (
        '"org_id":1,"request_key":"a","ingest_ts_utc":"2025-08-24T12:00:00.000000Z"'
    )
    assert file.read_text().splitlines() == [
        f'{{"n":1.50, "org_id__field":77,"in":{{"org_id":8}},"ingest_date__field":"old","lead_id":null,{metadata}}}',
        f'{{ {metadata},"lead_id":"a"}}',
    ]


@pytest.mark.parametrize(
    ("endpoint", "limit"),
    [(ACTIVITY, 10_000), (LEAD, 1_000)],
    ids=["activities", "leads"],
)
def test_file_row_limit_applies_by_default(spark, tmp_path, endpoint, limit):
    files = list_data_files(
        land_raw_records(spark, tmp_path, ["{}"] * (limit + 1), endpoint)
    )
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, limit]


def test_contact_count_handles_unexpected_keys_and_types(spark, tmp_path):
    documents = {
        "a": {"contacts": [{}, {}], "Contacts": 1},
        "b": {"contacts": "[1,2,3]"},
        "c": {"contacts": ["", {}]},
    }
    log = [
        attempt("me", "", "", {}),
        *(
            attempt("search", f"2025-08-{day}", "", make_search_page(*documents))
            for day in (23, 24)
        ),
    ]
    for lead, document in documents.items():
        log += [
            attempt("activity", lead, "", {"data": []}),
            attempt("lead", lead, "", {"id": lead, **document}),
        ]
    result_df = ingest_window_lead_details(
        spark, create_data_dir(tmp_path, api_responses=log)
    )
    assert rows(result_df, "id", "n_contacts") == [("a", 2), ("b", None), ("c", 2)]


def test_schema_drift_read_distinguishes_numbers_from_numeric_strings(spark, tmp_path):
    values = ["1.0E7", '"1.0E7"', '"12.5"', '3,"Duration":9', '""']
    landed_rows = [
        (1, NOON, NOON.date(), f'{{"id":"r{n}","duration":{text}}}')
        for n, text in enumerate(values)
    ]
    result_df = read_drifting_batches(
        spark, create_data_dir(tmp_path, landed_activities=landed_rows)
    )
    assert [duration for _, duration in rows(result_df, "id", "duration")] == [
        1e7,
        None,
        12.5,
        3,
        None,
    ]


def test_inferred_schema_omits_only_empty_object_fields(spark, tmp_path):
    records = [
        {"list": [{}], "nested": {"a": {}}, "": 1, "empty": {}, "n": ""},
        {"empty": None, "n": 5},
    ]
    data_dir = create_data_dir(
        tmp_path, api_responses=[attempt("activity", "a", "", {"data": records})]
    )
    assert rows(infer_activity_schema(spark, data_dir)) == [
        ("", "bigint", 1, 1),
        ("list", "array", 1, 1),
        ("n", "string", 2, 2),
        ("nested", "struct", 1, 1),
    ]
