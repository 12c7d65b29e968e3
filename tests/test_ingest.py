"""End-to-end ingest tests for output layout, failure handling, restarts and the CLI, using a synthetic request log."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest

from landfall import (
    IngestSettings,
    RecordedApi,
    backfill,
    ingest_from_tables,
    ingest_runs,
    ingest_window,
    retry_failed_leads,
    retry_searches,
)
from landfall.cli import main
from landfall.lake.buckets import BucketedTable
from landfall.lake.catalog import discover_partitions, create_external_table
from landfall.lake.reading import read_with_schema_drift, read_landed
from landfall.storage import Folder, create_small_df, unique_name
from landfall.streaming.jobs import replay
from landfall.streaming.landing import refresh_touched_leads
from tests.helpers import (
    NOON,
    attempt,
    list_data_files,
    create_data_dir,
    make_search_page,
    rows,
    table,
)
from tests.stand_ins import RecordingTransport, ReplayTransport, make_live_api

FIRST_PAGE = [
    {"id": "a1", "nested": {"tags": ["x"]}, "ingest_date": "legacy"},
    {"id": "a2", "lead_id": None},
    {"id": "a3", "lead_id": ""},
    {"id": "a4", "lead_id": "z"},
]
REQUEST_LOG = [
    attempt("me", "", "", "not even JSON"),
    attempt("search", "2025-08-23", "", make_search_page("b", "a", "b")),
    attempt("search", "2025-08-24", "", make_search_page("quiet", "a")),
    attempt("activity", "a", "", {"data": FIRST_PAGE}),
    attempt(
        "activity",
        "b",
        "",
        {"data": [{"id": "b1", "activity_at": "t"}], "has_more": True},
    ),
    attempt("activity", "b", "t", "gone", status=404),
    attempt("activity", "quiet", "", {"data": []}),
    *(attempt("lead", lead, "", {"id": lead}) for lead in ("a", "b", "quiet")),
    attempt("me", "", "", {}, status=204, org=2),
    attempt("me", "", "", {}, org=3),
    attempt("search", "2025-08-23", "", make_search_page("c"), org=3),
    attempt("activity", "c", "", {"data": [{"id": "c1"}]}, org=3),
]
EXPECTED_LANDED_ROWS = [("a1", "a"), ("a2", None), ("a3", ""), ("a4", "z"), ("b1", "b")]


@pytest.fixture
def orgs(spark):
    return create_small_df(spark, [(1,), (2,), (3,)], "org_id long")


@pytest.fixture
def recorded(spark):
    return RecordedApi(table(spark, "api_responses", REQUEST_LOG))


@pytest.fixture
def lake(tmp_path):
    return tmp_path / "the lake"


@pytest.fixture
def settings(lake):
    return IngestSettings(f"{lake}//", run_ts=NOON)


def landed(spark, lake, dataset="activities", columns="id string, lead_id string"):
    return rows(read_landed(spark, str(lake / dataset), columns))


@pytest.mark.parametrize("source", ["recorded", "live"])
def test_ingest_window_with_lead_details(spark, recorded, orgs, settings, lake, source):
    api = (
        recorded
        if source == "recorded"
        else make_live_api(ReplayTransport(REQUEST_LOG))
    )
    result = ingest_window(api, orgs, replace(settings, fetch_lead_details=True))

    assert result.rows_written == {"activities": 5, "leads": 2, "errors": 3}
    assert rows(result.report) == [
        (1, "done", 5, 3, 5, 2, 1, 0),
        (2, "auth_failed", 0, 0, 0, 0, 0, 0),
        (3, "search_failed", 0, 0, 0, 0, 0, 0),
    ]
    assert {file.parent.name for file in list_data_files(lake)} == {
        "ingest_date=2025-08-24"
    }
    assert landed(spark, lake) == EXPECTED_LANDED_ROWS
    assert landed(spark, lake, "leads", "id string") == [("a",), ("quiet",)]
    assert landed(
        spark, lake, "errors", "org_id long, endpoint string, request_key string"
    ) == [
        (1, "activity", "b"),
        (2, "me", ""),
        (3, "search", "2025-08-24"),
    ]
    first_activity_df = spark.read.parquet(str(lake / "activities")).filter("id = 'a1'")
    assert rows(first_activity_df, "nested.tags", "ingest_ts_utc", "ingest_date") == [
        (["x"], NOON, NOON.date())
    ]


def test_run_does_not_fetch_beyond_lead_limit(orgs, settings, lake, tmp_path):
    recorder = RecordingTransport(ReplayTransport(REQUEST_LOG), tmp_path)
    ingest_window(
        make_live_api(recorder),
        orgs,
        replace(settings, lead_limit=1, output_format="json"),
    )
    assert {
        url.split("lead_id=")[1][0] for url in recorder.urls() if "lead" in url
    } == {"b"}
    (record,) = [
        json.loads(file.read_text()) for file in list_data_files(lake / "activities")
    ]
    assert (record["id"], record["lead_id"], record["ingest_ts_utc"]) == (
        "b1",
        "b",
        "2025-08-24T12:00:00.000000Z",
    )
    assert not (lake / "leads").exists()


@pytest.mark.parametrize("output_format", ["parquet", "json"])
def test_retry_writes_only_failed_leads(
    spark, recorded, orgs, settings, lake, tmp_path, output_format
):
    def read_dataset(dataset, columns):
        return read_landed(spark, str(lake / dataset), columns, output_format)

    settings = replace(settings, fetch_lead_details=True, output_format=output_format)
    ingest_window(recorded, orgs, settings)
    errors_df = read_dataset(
        "errors",
        "org_id long, endpoint string, request_key string, ingest_ts_utc timestamp",
    )
    missing_page = attempt(
        "activity", "b", "t", {"data": [{"id": "b2"}, {"id": "b1"}, {}]}, number=0
    )
    recorder = RecordingTransport(
        ReplayTransport([*REQUEST_LOG, missing_page]), tmp_path
    )
    retry_settings = replace(settings, run_ts=NOON + timedelta(hours=1))

    result = retry_failed_leads(make_live_api(recorder), errors_df, retry_settings)
    assert (result.rows_written, len(recorder.urls())) == (
        {"activities": 3, "leads": 1, "errors": 0},
        4,
    )
    assert rows(result.outcomes) == [(1, "b", "recovered")]
    assert rows(read_dataset("activities", "id string, lead_id string")) == [
        (None, "b"),
        *EXPECTED_LANDED_ROWS,
        ("b1", "b"),
        ("b2", "b"),
    ]
    files = list_data_files(lake)
    retry_failed_leads(make_live_api(recorder), errors_df, retry_settings)
    assert list_data_files(lake) == files


def test_retry_completes_truncated_search_without_duplicates(
    spark, orgs, settings, lake
):
    pages = [
        attempt("search", "2025-08-24", *page)
        for page in [
            ("", make_search_page("b", cursor="2")),
            ("2", make_search_page("a", "b")),
        ]
    ]
    api = make_live_api(
        ReplayTransport([REQUEST_LOG[0], *pages, *REQUEST_LOG[3:6]]), tasks=1
    )
    settings = replace(settings, start_date=NOON.date(), max_pages=1)
    ingest_window(api, orgs.filter("org_id = 1"), settings)
    assert landed(spark, lake) == EXPECTED_LANDED_ROWS[4:]
    for _ in range(2):
        report_df = retry_searches(
            api, spark.read.parquet(str(lake / "errors")), settings
        ).report
        assert (rows(report_df, "outcome"), landed(spark, lake)) == (
            [("done",)],
            EXPECTED_LANDED_ROWS,
        )


def test_ingest_runs_fetches_shared_leads_once_and_writes_per_run(
    spark, lake, tmp_path
):
    def make_run(run_id, org=1, start="", limit="", details="", output_format=""):
        return (
            run_id,
            org,
            NOON + timedelta(minutes=run_id),
            start,
            "",
            "",
            "",
            limit,
            details,
            output_format,
            "",
            "",
        )

    runs = [
        make_run(1, limit="1"),
        make_run(2, start="2025-08-24", details="true", output_format="json"),
        make_run(3, limit="2"),
    ]
    runs += [
        make_run(4, output_format="csv"),
        make_run(5, org=2),
        make_run(6, org=3),
        make_run(7, start="2025-08-30"),
    ]
    recorder = RecordingTransport(ReplayTransport(REQUEST_LOG), tmp_path)
    assert rows(
        ingest_runs(
            make_live_api(recorder), table(spark, "ingest_runs", runs), str(lake)
        )
    ) == [
        (1, "done", "parquet", 1, 1),
        (2, "done", "json", 2, 0),
        (3, "done", "parquet", 2, 1),
        (4, "invalid", None, 0, 0),
        (5, "auth_failed", "parquet", 0, 0),
        (6, "search_failed", "parquet", 0, 0),
        (7, "done", "parquet", 0, 0),
    ]
    lead_urls = [url for url in recorder.urls() if "lead" in url]
    assert len(lead_urls) == len(set(lead_urls)) == 6
    assert landed(
        spark,
        lake / "parquet",
        columns="run_id long, id string, ingest_ts_utc timestamp",
    ) == [
        (run_id, record_id, NOON + timedelta(minutes=run_id))
        for run_id, records in (
            (1, EXPECTED_LANDED_ROWS[4:]),
            (3, EXPECTED_LANDED_ROWS),
        )
        for record_id, _ in records
    ]
    assert rows(spark.read.json(str(lake / "json" / "leads")), "run_id", "id") == [
        (2, "a"),
        (2, "quiet"),
    ]
    assert landed(spark, lake, "errors", "run_id long") == [(1,), (3,), (5,), (6,)]


def test_all_readers_see_output_of_all_writers(spark, recorded, orgs, settings, lake):
    backfill(recorded, orgs, settings, n_batches=1)
    backfill_files = list_data_files(lake / "activities")
    ingest_window(recorded, orgs, settings)
    export = BucketedTable(
        spark.sql("SELECT 'c1' AS id, 'c' AS lead_id, 7 AS nested"), "lead_id", 2
    )
    refresh = partial(
        refresh_touched_leads,
        activities=export,
        output=str(lake),
        since=NOON,
        run_ts=NOON,
    )
    replay(
        refresh,
        create_small_df(spark, [("c", NOON)], "lead_id string, published_at timestamp"),
    )

    assert backfill_files < list_data_files(lake / "activities")
    assert {file.parent.name for file in list_data_files(lake / "activities")} == {
        "ingest_date=2025-08-24"
    }
    table_name = unique_name("shared")
    path = str(lake / "activities")
    create_external_table(spark, table_name, path, "id string, lead_id string")
    discover_partitions(spark, table_name)
    for df in (
        spark.table(table_name),
        read_landed(spark, path, "id string, lead_id string"),
        read_with_schema_drift(spark, path),
    ):
        assert rows(df, "id", "lead_id") == [
            *(row for row in EXPECTED_LANDED_ROWS for _ in range(2)),
            ("c1", "c"),
        ]
    assert set(rows(read_with_schema_drift(spark, path), "nested")) == {
        (None,),
        ('{"tags":["x"]}',),
        ("7",),
    }


def test_search_truncated_by_max_pages_is_reported_and_written(spark, orgs, settings):
    first_page = attempt(
        "search", "2025-08-24", "", make_search_page("a", cursor="more"), number=0
    )
    settings = replace(settings, start_date=NOON.date(), max_pages=1)
    result = ingest_window(
        make_live_api(ReplayTransport([*REQUEST_LOG, first_page])),
        orgs.filter("org_id = 1"),
        settings,
    )
    assert rows(result.errors, "endpoint", "ending") == [("search", "truncated")]
    assert rows(result.report) == [(1, "truncated", 1, 1, 4, 0, 0, 1)]
    assert (result.rows_written, result.n_truncated()) == (
        {"activities": 4, "errors": 1},
        1,
    )


def test_long_search_is_truncated_only_when_max_pages_is_set(spark, lake, tmp_path):
    pages = [
        attempt(
            "search", "2025-08-24", str(n or ""), make_search_page(cursor=str(n + 1))
        )
        for n in range(506)
    ]
    log = [
        REQUEST_LOG[0],
        REQUEST_LOG[3],
        *pages,
        attempt("search", "2025-08-24", "506", make_search_page("a")),
    ]
    argv = [
        "--replay",
        f"{create_data_dir(tmp_path, api_responses=log)}/api_responses.parquet",
        "--org-id",
        "1",
    ]
    argv += [
        "--output",
        str(lake),
        "--start-date",
        "2025-08-24",
        "--end-date",
        "2025-08-24",
    ]
    assert (main([*argv, "--max-pages", "500"], spark), landed(spark, lake)) == (3, [])
    assert (main(argv, spark), landed(spark, lake)) == (0, EXPECTED_LANDED_ROWS[:4])


def test_inverted_date_window_writes_no_activities(recorded, orgs, settings, lake):
    result = ingest_window(recorded, orgs, replace(settings, end_date=date(2025, 8, 1)))
    assert rows(result.report, "outcome", "n_leads") == [
        ("auth_failed", 0),
        ("done", 0),
        ("done", 0),
    ]
    assert not (lake / "activities").exists()


def test_window_bounds_default_independently_from_utc_date():
    late_evening = datetime.fromisoformat("2025-08-23T20:00:00-07:00")
    window = IngestSettings("lake", run_ts=late_evening).window
    assert (window.start, window.end) == (date(2025, 8, 23), date(2025, 8, 24))
    assert (
        IngestSettings("lake", date(2025, 1, 1)).window.end == datetime.now(UTC).date()
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"output_format": "csv"},
        {"output_format": "Parquet"},
        {"max_pages": 0},
        {"output": ""},
        {"end_date": "x"},
    ],
)
def test_invalid_settings_raise_on_construction(bad):
    with pytest.raises((ValueError, TypeError)):
        IngestSettings(**{"output": "lake", **bad})


def test_table_ingest_lead_limit_orders_by_day_then_arrival(spark, settings, lake):
    updates = [
        (1, "today", NOON),
        (2, "first", NOON - timedelta(hours=13)),
        (3, "second", NOON - timedelta(hours=30)),
    ]
    updates_df = table(
        spark,
        "object_updates",
        [(seq, 1, lead, "lead", ts, None) for seq, lead, ts in updates],
    )
    activities_df = create_small_df(
        spark, [(lead, lead) for _, lead, _ in updates], "id string, lead_id string"
    )
    assert ingest_from_tables(
        updates_df, activities_df, None, replace(settings, lead_limit=1)
    ) == {"activities": 1}
    assert landed(spark, lake) == [("first", "first")]


def test_resumed_backfill_does_not_repeat_requests(
    spark, orgs, settings, lake, tmp_path
):
    recorder = RecordingTransport(ReplayTransport(REQUEST_LOG), tmp_path)
    api = make_live_api(recorder)
    settings = replace(settings, fetch_lead_details=True)
    assert backfill(api, orgs, settings, n_batches=3, stop_after=1).batches_left == 2
    assert backfill(api, orgs, settings, n_batches=3).batches_left == 0
    files = list_data_files(lake)
    sent_urls = recorder.urls()
    assert rows(backfill(api, orgs, settings, n_batches=3).failed_orgs) == [(2,), (3,)]

    assert (list_data_files(lake), recorder.urls()) == (files, sent_urls)
    lead_urls = [url for url in sent_urls if "lead" in url]
    assert len(lead_urls) == len(set(lead_urls)) == 6
    table_name = unique_name("backfilled")
    create_external_table(
        spark, table_name, str(lake / "activities"), "id string, lead_id string"
    )
    discover_partitions(spark, table_name)
    assert rows(spark.table(table_name), "id", "lead_id") == EXPECTED_LANDED_ROWS
    with pytest.raises(ValueError, match="other settings"):
        backfill(api, orgs, settings, n_batches=4)


@pytest.mark.parametrize(
    "stop_before", ["_backfill/", "_batches/", "/activities/", "/leads/", ".committed"]
)
def test_interrupted_backfill_commits_batches_atomically(
    spark, orgs, settings, lake, monkeypatch, stop_before
):
    api = make_live_api(ReplayTransport(REQUEST_LOG), tasks=1)
    settings = replace(settings, fetch_lead_details=True)

    def inject_interrupt(method):
        def wrapper(folder, target):
            path = target.path if isinstance(target, Folder) else (folder / target).path
            if stop_before in path.removeprefix(str(lake)):
                raise InterruptedError
            method(folder, target)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        for method_name in ("mark", "move_to"):
            patch.setattr(
                Folder, method_name, inject_interrupt(getattr(Folder, method_name))
            )
        backfill(api, orgs, settings, n_batches=1)
    assert landed(spark, lake) == landed(spark, lake, "leads") == []
    assert read_with_schema_drift(spark, str(lake / "activities")).isEmpty()

    backfill(api, orgs, settings, n_batches=1)
    assert landed(spark, lake) == EXPECTED_LANDED_ROWS
    assert landed(spark, lake, "leads", "id string") == [("a",), ("quiet",)]


def test_cli_output_and_exit_codes(spark, recorded, lake, tmp_path):
    recorded.responses.write.parquet(str(tmp_path / "log"))
    argv = [
        "--replay",
        str(tmp_path / "log"),
        "--output",
        str(lake),
        "--start-date",
        "2025-08-23",
    ]
    argv += ["--end-date", "2025-08-24", "--max-rows-per-file", "2"]
    assert main([*argv, "--org-id", "1"], spark) == 0
    assert landed(spark, lake) == EXPECTED_LANDED_ROWS
    assert len(list_data_files(lake / "activities")) == 3
    assert main([*argv, "--org-id", "2"], spark) == 1
    with pytest.raises(SystemExit):
        main([*argv, "--org-id", "1", "--max-pages", "0"], spark)
