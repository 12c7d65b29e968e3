"""Tests for streaming jobs using hand-written micro-batches, with a restart before each batch."""

from datetime import timedelta
from functools import partial

import pytest

from landfall.lake.buckets import BucketedTable
from landfall.sources.tables import SCHEMAS
from landfall.storage import create_small_df
from landfall.streaming import landing, monitors
from landfall.streaming.jobs import watch_folder
from tests.helpers import NOON, attempt, list_data_files, rows, table

ONE_MICROSECOND = timedelta(microseconds=1)


def event(event_id, minutes=0, action="updated", lead="a", extra=timedelta()):
    event_time = NOON + timedelta(minutes=minutes) + extra
    return (
        event_id,
        1,
        "lead",
        lead,
        lead,
        action,
        event_time,
        event_time,
        None,
        None,
        None,
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Provide a runner that appends rows to each named source, processes all available data and returns the result."""

    def run_job(make_job, **rows_by_table):
        for table_name, new_rows in rows_by_table.items():
            table(spark, table_name, new_rows).coalesce(1).write.parquet(
                str(tmp_path / table_name), mode="append"
            )
        streams = [
            watch_folder(spark, str(tmp_path / table_name), SCHEMAS[table_name])
            for table_name in rows_by_table
        ]
        job = make_job(*streams, output=str(output))
        job.catch_up()
        return job.result()

    return run_job


def delete_last_checkpoint_commit(output):
    """Delete the last batch's checkpoint commit so that Spark replays that batch."""
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_late_and_duplicate_events_are_ingested_exactly_once(run, output):
    job = partial(landing.incremental_ingest, since=NOON)
    run(job, change_events=[event(1), event(2, 99_999), event(2, 99_999)])
    delete_last_checkpoint_commit(output)
    assert rows(
        run(job, change_events=[event(2, 99_999), event(3, extra=ONE_MICROSECOND)]),
        "event_id",
    ) == [(2,), (3,)]
    files_before = list_data_files(output)
    run(job, change_events=[])
    assert list_data_files(output) == files_before


def corrupt_files(directory, path_substring):
    """Corrupt matching data files so that any job that still reads them fails."""
    files = [file for file in list_data_files(directory) if path_substring in str(file)]
    assert files
    for file in files:
        file.write_text("spoilt")


def test_deduplication_reads_only_key_partitions_for_batch_dates(run, output):
    job = partial(landing.incremental_ingest, since=NOON)
    run(job, change_events=[event(1, 1), event(2, 3 * 24 * 60)])
    corrupt_files(output / "_seen_events", "2025-08-24")
    later_events = [event(event_id, 3 * 24 * 60) for event_id in (2, 3)]
    assert rows(run(job, change_events=later_events), "event_id") == [(1,), (2,), (3,)]


def test_freshness_reads_only_partitions_within_batch_match_window(spark, run, output):
    document = 1, NOON, NOON.date(), '{"id":"a"}'
    run(monitors.landing_freshness, change_events=[event(1)], landed_leads=[document])
    corrupt_files(output, "2025-08-24")
    run(
        monitors.landing_freshness,
        change_events=[event(2, -9 * 24 * 60), event(3, 9 * 24 * 60)],
        landed_leads=[],
    )
    assert rows(
        spark.read.parquet(str(output / "updates" / "ingest_date=2025-08-15")),
        "event_id",
    ) == [(2,)]


def test_lookup_reads_only_buckets_for_requested_keys(spark):
    bucketed_table = BucketedTable(spark.range(1000), "id", n_buckets=10)
    matched_df = bucketed_table.rows_of(spark.range(7, 8))
    assert rows(matched_df) == [(7,)] and len(matched_df.inputFiles()) == 1


def test_lead_is_refreshed_only_on_first_change_event(spark, run, output):
    activities_df = create_small_df(
        spark,
        [("1", "a"), ("1", "a"), ("2", "b"), ("3", "c")],
        "id string, lead_id string",
    )
    job = partial(
        landing.refresh_touched_leads,
        activities=BucketedTable(activities_df, "lead_id", 4),
        since=NOON,
    )
    run(job, change_events=[event(1), event(2, lead="c", extra=-ONE_MICROSECOND)])
    delete_last_checkpoint_commit(output)
    assert rows(run(job, change_events=[event(3, 5), event(4, lead="b")]), "id") == [
        ("1",),
        ("2",),
    ]


def test_failed_responses_are_written_to_error_table_once(spark, run, output):
    attempts = [
        attempt("activity", "a", "", "busy", 429),
        attempt("activity", "a", "", {"data": [{"n": 1}] * 2}, number=2),
    ]
    run(landing.land_pages, api_responses=attempts)
    assert (
        rows(run(landing.land_pages, api_responses=attempts), "lead_id", "payload")
        == [("a", '{"n": 1}')] * 2
    )
    assert rows(
        spark.read.parquet(str(output / "errors")), "response_class", "body"
    ) == [("retryable", "busy")]


def test_deleted_object_is_restored_only_by_newer_event(run, output):
    assert (
        rows(
            run(
                landing.apply_changes, change_events=[event(1), event(5, 10, "deleted")]
            )
        )
        == []
    )
    assert (
        rows(run(landing.apply_changes, change_events=[event(9, 9), event(4, 10)]))
        == []
    )
    delete_last_checkpoint_commit(output)
    assert rows(
        run(landing.apply_changes, change_events=[event(6, 10)]), "event_id"
    ) == [(6,)]


def test_replayed_batch_is_not_double_counted(run, output):
    run(monitors.hourly_changes, change_events=[event(1), event(2, 60)])
    delete_last_checkpoint_commit(output)
    counts_df = run(
        monitors.hourly_changes,
        change_events=[event(1), event(3, 60, extra=-ONE_MICROSECOND)],
    )
    assert rows(counts_df, "hour_start", "n_events") == [
        (NOON, 2),
        (NOON + timedelta(hours=1), 1),
    ]


def test_late_event_merges_two_session_windows(run):
    initial_events = [event(1), event(2, 60), event(3, 90, extra=ONE_MICROSECOND)]
    assert rows(
        run(monitors.change_bursts, change_events=initial_events), "n_events"
    ) == [(1,), (1,), (1,)]
    assert rows(
        run(monitors.change_bursts, change_events=[event(4, 30)]), "n_events"
    ) == [(1,), (3,)]


def test_late_arriving_document_resolves_unmatched_event_or_reduces_lag(run):
    def make_document(lead, delay):
        return 1, NOON + delay, NOON.date(), f'{{"id":"{lead}"}}'

    def run_and_get_lags(events, documents):
        freshness_df = run(
            monitors.landing_freshness, change_events=events, landed_leads=documents
        )
        return [
            landed_at and landed_at - NOON
            for _, landed_at in rows(freshness_df, "event_id", "landed_at")
        ]

    max_lag = timedelta(hours=48)
    assert run_and_get_lags(
        [event(1), event(2, lead="b")],
        [make_document("a", -ONE_MICROSECOND), make_document("c", ONE_MICROSECOND)],
    ) == [None, None]
    assert run_and_get_lags(
        [], [make_document("a", max_lag), make_document("b", max_lag + ONE_MICROSECOND)]
    ) == [max_lag, None]
    assert run_and_get_lags(
        [event(3, lead="c")], [make_document("a", timedelta())]
    ) == [timedelta(), None, ONE_MICROSECOND]
