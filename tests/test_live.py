"""Test live API fetching on Spark, using fake transports and dummy API keys."""

import json
import time
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from landfall.functions.json import with_json_fields
from landfall.plans.runs import send_searches
from landfall.sources.client import Response
from landfall.sources.endpoints import ACTIVITY, LEAD, OPPORTUNITY, SEARCH
from landfall.sources.recorded import RecordedApi
from landfall.sources.scan import CHAIN_KEY_COLUMNS
from landfall.sources.tables import read_table
from landfall.storage import create_small_df
from tests.helpers import (
    NOON,
    attempt,
    get_executed_plan,
    make_search_page,
    rows,
    table,
)
from tests.stand_ins import (
    BASE_URL,
    ActivityHistoryTransport,
    RecordingTransport,
    ReplayTransport,
    FakeClock,
    key_of,
    make_live_api,
)


def keys(spark, *request_keys, org=1):
    return create_small_df(
        spark, [(org, key) for key in request_keys], "org_id long, request_key string"
    )


def collect_ids(scan):
    return [
        record_id
        for (record_id,) in rows(
            with_json_fields(scan.records, "record", ["id"]), F.col("id").cast("int")
        )
    ]


@pytest.mark.parametrize(
    "endpoint",
    [SEARCH, ACTIVITY, LEAD, OPPORTUNITY],
    ids=lambda endpoint: endpoint.name,
)
def test_live_fetch_matches_replay(spark, odd_dir, endpoint):
    # Exclude timeouts and redirects: a live fetch retries timeouts and rejects redirects, but a replay does neither.
    log_df = read_table(spark, odd_dir, "api_responses").filter(
        f"endpoint = '{endpoint.name}' AND status != 302"
    )
    keys_df = log_df.select(*CHAIN_KEY_COLUMNS).distinct()
    replayed = RecordedApi(log_df).scan(endpoint, keys_df, max_pages=2)
    fetched = make_live_api(ReplayTransport(rows(log_df)), ties="strict").scan(
        endpoint, keys_df, max_pages=2
    )
    assert rows(fetched.records) == rows(replayed.records)
    outcome_columns = [
        *CHAIN_KEY_COLUMNS,
        "n_pages",
        "n_records",
        "last_cursor",
        "ending",
    ]
    assert rows(fetched.chains, *outcome_columns) == rows(
        replayed.chains, *outcome_columns
    )
    assert fetched.chains.dtypes == replayed.chains.dtypes


@pytest.mark.parametrize(
    ("ties", "expected"), [("strict", [0, 1, 2, 4]), ("overlap", [0, 1, 2, 3, 4])]
)
def test_timestamp_tie_at_page_boundary(spark, ties, expected):
    scan = make_live_api(ActivityHistoryTransport(9, 8, 7, 7, 6), ties=ties).scan(
        ACTIVITY, keys(spark, "a"), page_size=3
    )
    assert collect_ids(scan) == expected
    assert rows(scan.chains, "n_records", "ending") == [(len(expected), "complete")]


def test_page_size_grows_when_ties_exceed_one_page(spark):
    scan = make_live_api(ActivityHistoryTransport(9, 7, 7, 7, 7, 6)).scan(
        ACTIVITY, keys(spark, "a"), page_size=3
    )
    assert collect_ids(scan) == [0, 1, 2, 3, 4, 5]
    assert rows(scan.chains, "n_records", "ending") == [(6, "complete")]


def test_overlap_mode_preserves_source_duplicates(spark):
    transport = ActivityHistoryTransport(9, 8, 7, 6)
    transport.records = [transport.records[n] for n in (0, 0, 1, 1, 2)] + [
        transport.records[3] | {"id": None}
    ] * 2
    scan = make_live_api(transport).scan(ACTIVITY, keys(spark, "a"), page_size=3)
    assert collect_ids(scan) == [None, None, 0, 0, 1, 1, 2]
    assert rows(scan.chains, "n_records") == [(7,)]


@pytest.mark.parametrize("source", ["recorded", "live"])
def test_non_string_cursors_preserve_literal_formatting(spark, source):
    log = [
        attempt("search", "2025-08-24", "", '{"data":[],"cursor":1.50}'),
        attempt("search", "2025-08-24", "1.50", '{"data":[],"cursor":[true, 1e3]}'),
        attempt("search", "2025-08-24", "[true,1e3]", make_search_page("a")),
        attempt(
            "activity",
            "a",
            "",
            '{"data":[{"activity_at":1724457600.25}],"has_more":true}',
        ),
        attempt("activity", "a", "1724457600.25", {"data": [{}]}),
    ]
    api = (
        RecordedApi(table(spark, "api_responses", log))
        if source == "recorded"
        else make_live_api(ReplayTransport(log))
    )
    assert rows(
        api.scan(SEARCH, keys(spark, "2025-08-24")).chains, "n_pages", "ending"
    ) == [(3, "complete")]
    assert rows(api.scan(ACTIVITY, keys(spark, "a")).chains, "n_pages", "ending") == [
        (2, "complete")
    ]


def test_long_history_is_split_across_tasks_without_data_loss(spark, tmp_path):
    transport = ActivityHistoryTransport(
        *(-((i // 2) ** 1.5) for i in range(60)), *(-200 - n / 1000 for n in range(240))
    )

    def record_task_id(*request):
        (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
        return transport(*request)

    scan = make_live_api(record_task_id, split_after=4, tasks=8).scan(
        ACTIVITY, keys(spark, "hot"), page_size=5
    )
    assert collect_ids(scan) == list(range(300))
    assert rows(scan.chains, "n_records", "ending") == [(300, "complete")]
    assert len(list(tmp_path.iterdir())) > 4
    ordered_rows = rows(
        with_json_fields(scan.records, "record", ["id"]),
        "page_no",
        "pos",
        F.col("id").cast("int"),
    )
    assert [record_id for *_, record_id in ordered_rows] == list(range(300)) and len(
        {row[:2] for row in ordered_rows}
    ) == 300


def test_failed_time_range_fails_entire_chain(spark):
    transport = ActivityHistoryTransport(*range(0, -60, -1))

    def fail_middle_range(url, *args):
        return Response(403) if "11%3A59%3A3" in url else transport(url, *args)

    scan = make_live_api(fail_middle_range, split_after=2).scan(
        ACTIVITY, keys(spark, "hot"), page_size=5
    )
    assert rows(scan.chains, "ending", "status") == [("request_failed", 403)]


def test_repeated_reads_do_not_resend_requests(spark, tmp_path):
    recorder = RecordingTransport(ActivityHistoryTransport(3, 2, 1), tmp_path)
    scan = make_live_api(recorder, ties="strict").scan(
        ACTIVITY, keys(spark, "a b"), page_size=500
    )
    assert scan.records.count() == len(collect_ids(scan)) == 3
    assert recorder.urls() == [f"{BASE_URL}/activity/?lead_id=a+b&limit=100"]
    assert "Arrow" not in get_executed_plan(scan.records)


def test_task_retry_does_not_duplicate_rows(spark):
    transport = ActivityHistoryTransport(4, 3, 2, 1)

    def fail_first_attempt(url, *args):
        if "activity_at__lt" in url and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return transport(url, *args)

    assert collect_ids(
        make_live_api(fail_first_attempt, ties="strict").scan(
            ACTIVITY, keys(spark, "a"), page_size=2
        )
    ) == [0, 1, 2, 3]


def test_task_retry_resends_only_requests_in_its_wave(spark, tmp_path):
    def fail_first_attempt(url, *args):
        if url.endswith("/39/") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return Response(
            200, json.dumps({"stage": TaskContext.get().stageId()}).encode()
        )

    recorder = RecordingTransport(fail_first_attempt, tmp_path)
    scan = make_live_api(recorder, lanes=1, tasks=1, wave_chains=10).scan(
        LEAD, keys(spark, *map(str, range(40)))
    )
    wave_by_key = dict(rows(scan.records, "request_key", "record"))
    assert len(wave_by_key) == 40 and len(set(wave_by_key.values())) == 4
    assert {
        wave_by_key[url.split("/")[-2]]
        for url, n in Counter(recorder.urls()).items()
        if n > 1
    } == {wave_by_key["39"]}


def test_throttled_org_backs_off_in_next_wave(spark, tmp_path):
    clock = FakeClock()

    def throttle_once(url, *args):
        if not (tmp_path / "throttled").exists():
            (tmp_path / "throttled").touch()
            return Response(429)
        return Response(
            200,
            json.dumps(
                {"stage": TaskContext.get().stageId(), "at": clock.now}
            ).encode(),
        )

    api = make_live_api(
        throttle_once,
        requests_per_second=1,
        lanes=1,
        tasks=1,
        wave_chains=10,
        clock=clock,
    )
    records = rows(api.scan(LEAD, keys(spark, *map(str, range(30)))).records, "record")
    request_times = sorted(tuple(json.loads(record).values()) for (record,) in records)
    interval_by_stage = {
        stage: next_ts - ts
        for (stage, ts), (next_stage, next_ts) in pairwise(request_times)
        if stage == next_stage
    }
    assert list(interval_by_stage.values()) == pytest.approx([1, 2, 1])


def test_org_rate_limit_is_enforced_across_tasks(spark):
    def respond_with_timestamp(*request):
        return Response(200, json.dumps({"at": time.time()}).encode())

    api = make_live_api(
        respond_with_timestamp, requests_per_second=40, lanes=4, tasks=8, clock=time
    )
    records_df = api.scan(LEAD, keys(spark, *map(str, range(60)))).records
    request_times = sorted(
        json.loads(record)["at"] for (record,) in rows(records_df, "record")
    )
    assert len(request_times) == 60
    assert (
        max(
            sum(start <= ts < start + 0.5 for ts in request_times)
            for start in request_times
        )
        <= 40 * 0.5 + 4
    )


def test_slow_org_does_not_block_other_orgs_in_same_task(spark):
    def simulate_latency(url, *args):
        start_time = time.time()
        time.sleep(1.5 if "slow" in url else 0)
        return Response(
            200, json.dumps({"began": start_time, "ended": time.time()}).encode()
        )

    keys_df = keys(spark, "slow", "slower").union(
        keys(spark, *map(str, range(30)), org=2)
    )
    records_df = (
        make_live_api(simulate_latency, lanes=1, tasks=1).scan(LEAD, keys_df).records
    )
    slow_timings, fast_timings = (
        [
            json.loads(text)
            for (text,) in rows(records_df.filter(f"org_id = {org}"), "record")
        ]
        for org in (1, 2)
    )
    assert max(timing["ended"] for timing in fast_timings) < min(
        timing["ended"] for timing in slow_timings
    )
    assert min(timing["ended"] for timing in slow_timings) <= max(
        timing["began"] for timing in slow_timings
    )


def test_api_keys_are_sent_only_to_known_hosts_and_redacted_from_output(
    spark, tmp_path
):
    recorder = RecordingTransport(
        lambda url, body, headers, _: Response(401, headers["Authorization"].encode()),
        tmp_path,
    )
    api = replace(
        make_live_api(recorder), api_key=lambda org: key_of(org) if org == 1 else None
    )
    urls = [
        (1, f"{BASE_URL}/me/"),
        (1, "https://crm.example.net/"),
        (1, "http://crm.example/"),
        (2, f"{BASE_URL}/me/"),
    ]
    requests_df = create_small_df(spark, urls, "org_id long, url string").withColumn(
        "body", F.lit(None).cast("string")
    )
    assert rows(api.fetch_table(requests_df, LEAD), "error_head") == [
        (b"Basic ***",),
        (b"not sent: no API key",),
        (b"not sent: unknown host",),
        (b"not sent: unknown host",),
    ]
    assert recorder.urls() == [f"{BASE_URL}/me/"]


def test_search_shared_by_two_runs_is_sent_once_after_auth_check(spark, tmp_path):
    log = [
        attempt("me", "", "", {}),
        attempt("search", "2025-08-23", "", "busy", status=429),
        attempt(
            "search", "2025-08-23", "", make_search_page("a", cursor="more"), number=2
        ),
        attempt("search", "2025-08-23", "more", make_search_page("b", "c")),
    ]
    recorder = RecordingTransport(ReplayTransport(log), tmp_path)
    runs = [
        (1, 1, NOON, None, "2025-08-23", *[None] * 5, BASE_URL, ""),
        (2, 1, NOON, *[""] * 7, BASE_URL + "/", ""),
    ]
    runs += [
        (3, 1, NOON, "2025-08-24", *[None] * 8),
        (4, 2, NOON, "2025-08-24", *[None] * 6, BASE_URL, ""),
    ]
    result_df = send_searches(
        make_live_api(recorder), table(spark, "ingest_runs", runs)
    )
    assert rows(
        result_df,
        "run_id",
        F.day("search_day"),
        "n_pages",
        "n_records",
        "n_attempts",
        "status",
        "ending",
    ) == [
        (1, 23, 2, 3, 3, 200, "complete"),
        (2, 23, 2, 3, 3, 200, "complete"),
        (2, 24, 0, 0, 1, 404, "request_failed"),
        (3, 24, 0, 0, 0, None, "request_failed"),
        (4, 24, 0, 0, 0, None, "auth_failed"),
    ]
    assert Counter(url.removeprefix(BASE_URL) for url in recorder.urls()) == {
        "/me/": 2,
        "/data/search/": 4,
    }
