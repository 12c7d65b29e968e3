"""Tests for jobs that rewrite or append to the data lake. The corrupt lines are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from landfall.lake.landing import land, stamp_ingest
from landfall.lake.partitions import WorkingDataset
from landfall.lake.reading import to_json_payloads
from landfall.plans.curation import (
    conform_activities,
    merge_documents,
    publish_activity_snapshot,
)
from landfall.plans.maintenance import (
    compact_json,
    plan_date_repair,
    plan_expiry,
    plan_purge,
)
from landfall.plans.reconciliation import repair_gaps
from landfall.storage import ScratchFolder, create_small_df
from tests.helpers import NOON, list_data_files, rows, table


def landed(spark, *records):
    """Build landed activities for org 1 from (ingest day of month, partition day of month, payload) tuples."""

    def make_row(ingest_day, partition_day, payload):
        payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
        return (
            1,
            NOON.replace(day=ingest_day),
            NOON.date().replace(day=partition_day),
            payload_text,
        )

    return table(spark, "landed_activities", [make_row(*record) for record in records])


def list_partition_files(dataset, day):
    return {file for file in dataset.read().inputFiles() if f"2025-08-{day:02}" in file}


def test_date_repair_moves_rows_and_rewrites_only_affected_partitions(spark):
    dataset = WorkingDataset(
        landed(spark, (2, 1, "late"), (2, 1, "late"), (2, 2, None), (3, 3, "stays")),
        "repair",
    )
    unaffected_files = list_partition_files(dataset, 3)
    dataset.apply(plan_date_repair(dataset.read()))
    assert rows(dataset.read(), F.day("ingest_date"), "payload") == [
        (2, None),
        (2, "late"),
        (2, "late"),
        (3, "stays"),
    ]
    assert list_partition_files(dataset, 3) == unaffected_files
    assert plan_date_repair(dataset.read()).days == {}


def test_purge_removes_only_rows_matching_org_and_lead(spark):
    purged = {"lead_id": "gone"}
    truncated = '{"lead_id":"gone"'
    retained = {"lead_id": "gone elsewhere"}
    dataset = WorkingDataset(
        landed(
            spark, (1, 1, purged), (2, 2, purged), (2, 2, truncated), (3, 3, retained)
        ),
        "purge",
    )
    deleted_df = create_small_df(
        spark, [(1, "gone"), (2, "gone elsewhere")], "org_id long, lead_id string"
    )
    unaffected_files = list_partition_files(dataset, 3)
    dataset.apply(plan_purge(dataset.read(), deleted_df, "lead_id"))
    assert rows(dataset.read(), F.day("ingest_date"), "payload") == [
        (2, truncated),
        (3, json.dumps(retained)),
    ]
    assert list_partition_files(dataset, 3) == unaffected_files
    assert plan_purge(dataset.read(), deleted_df, "lead_id").days == {}


def test_expiry_keeps_latest_versions_recent_days_and_rows_without_an_id(spark):
    payload_a = {"id": "a"}
    payload_b = {"id": "b"}
    blank_id = {"id": ""}
    retained = [
        (2, 2, payload_b),
        (2, 2, payload_b),
        (2, 2, blank_id),
        (3, 3, blank_id),
        (5, 5, payload_a),
        (6, 3, payload_a),
    ]
    dataset = WorkingDataset(
        landed(
            spark, (1, 1, payload_a), (1, 1, payload_b), (2, 2, payload_a), *retained
        ),
        "expiry",
    )
    cutoff_date = NOON.date().replace(day=5)
    unaffected_files = list_partition_files(dataset, 3) | list_partition_files(
        dataset, 5
    )
    dataset.apply(plan_expiry(dataset.read(), cutoff_date))
    assert rows(dataset.read()) == rows(landed(spark, *retained))
    assert (
        list_partition_files(dataset, 3) | list_partition_files(dataset, 5)
        == unaffected_files
    )
    assert plan_expiry(dataset.read(), cutoff_date).days == {}


def test_interrupted_rewrite_loses_no_rows(spark, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    input_df = landed(
        spark, (1, 1, {"id": "a"}), (1, 1, {"id": "b"}), (2, 2, {"id": "a"})
    )
    dataset = WorkingDataset(input_df, "stopped")
    monkeypatch.setattr(ScratchFolder, "remove_file", raise_interrupted)
    with pytest.raises(InterruptedError):
        dataset.apply(plan_expiry(dataset.read(), NOON.date()))
    assert set(rows(dataset.read())) == set(rows(input_df))


def test_typed_dataset_supports_purge_and_curation(spark, tmp_path):
    input_rows = [(1, "a1", "gone", [1]), (1, "a2", "kept", [2])]
    typed_df = create_small_df(
        spark, input_rows, "org_id long, id string, lead_id string, `x.y` array<int>"
    )
    dataset = WorkingDataset(stamp_ingest(typed_df, NOON), "typed")
    dataset.apply(
        plan_purge(dataset.read(), typed_df.filter("lead_id = 'gone'"), "lead_id")
    )
    snapshot_df = publish_activity_snapshot(
        to_json_payloads(dataset.read()), str(tmp_path)
    )
    assert rows(snapshot_df, "id", "payload") == [
        ("a2", '{"id":"a2","lead_id":"kept","x.y":[2]}')
    ]


def test_json_compaction_deduplicates_and_quarantines_corrupt_lines(spark, tmp_path):
    source_dir = tmp_path / "json"
    batch_df = spark.sql(
        "SELECT 1L AS org_id, 'a' AS id, named_struct('n', 2) AS nested"
    )
    for ingest_ts in (NOON, NOON, NOON + timedelta(microseconds=1)):
        land(stamp_ingest(batch_df, ingest_ts), str(source_dir), "json")
    (source_dir / "ingest_date=2025-08-24" / "part-cut.json").write_text(
        '{"id":"cu\n{"id":"cu\n'
    )

    assert rows(compact_json(spark, str(source_dir), str(tmp_path))) == [
        (NOON.date(), 5, 2, 1, 2)
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "line", "n_times"
    ) == [('{"id":"cu', 2)]
    assert rows(
        spark.read.parquet(str(tmp_path / "records")),
        "ingest_ts_utc",
        "org_id",
        "nested.n",
    )[0] == (NOON, 1, 2)


def test_gap_repair_is_idempotent(spark, tmp_path):
    created_at_by_id = {"landed": "01T12", "missing": "02T12", "too new": "02T13"}
    export_rows = [
        (activity_id, "a", f"2025-08-{day_hour}:00:00", "note")
        for activity_id, day_hour in created_at_by_id.items()
    ] * 2
    activities_df = create_small_df(
        spark,
        export_rows,
        "id string, lead_id string, date_created string, note string",
    )
    landed_df = landed(spark, (2, 2, {"id": "landed", "lead_id": "a"}))
    assert rows(
        repair_gaps(activities_df, landed_df, str(tmp_path), NOON),
        "n_due",
        "n_appended",
    ) == [(2, 1)]
    files_before = list_data_files(tmp_path)
    repair_gaps(activities_df, landed_df, str(tmp_path), NOON)
    assert list_data_files(tmp_path) == files_before
    assert rows(spark.read.parquet(str(tmp_path)), "id", "note") == [
        ("missing", "note")
    ]


def test_quarantined_rows_keep_their_payload(spark, tmp_path):
    valid_payload = {
        "id": "a",
        "lead_id": "b",
        "date_created": "2025-08-24T12:00:00",
        "duration": "42",
    }
    invalid_payload = valid_payload | {"duration": 42.5}
    result = conform_activities(
        landed(spark, (1, 1, valid_payload), (1, 1, invalid_payload)), str(tmp_path)
    )
    assert rows(result.accepted, "activity_time", "duration_s") == [(NOON, 42)]
    assert rows(result.rejected, "reject_reason", "payload") == [
        ("bad_duration", json.dumps(invalid_payload))
    ]


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    publish_activity_snapshot(landed(spark, (1, 1, {"id": "old"})), str(tmp_path))
    assert rows(
        publish_activity_snapshot(landed(spark, (1, 1, {"id": "new"})), str(tmp_path)),
        "id",
    ) == [("new",)]


def test_documents_without_an_id_are_quarantined_once(spark, tmp_path):
    for _ in range(2):
        merged_df = merge_documents(
            landed(spark, (1, 1, {"id": "a"}), (1, 1, "{}"), (1, 1, None)),
            str(tmp_path),
        )
    assert rows(merged_df, "id") == [("a",)]
    assert rows(spark.read.parquet(str(tmp_path / "set_aside")), "payload") == [
        (None,),
        ("{}",),
    ]
