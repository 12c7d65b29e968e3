"""Tests for incremental event ingestion from the API, using a fake transport and synthetic events."""

import json
from datetime import datetime, timedelta
from urllib.parse import parse_qsl, urlsplit

import pytest

from landfall import IngestSettings, fetch_new_events
from landfall.lake.keyed_table import KeyedTable
from landfall.lake.reading import read_landed
from landfall.plans.event_fetch import get_cursor_table
from landfall.sources.client import Response
from landfall.storage import Folder
from tests.helpers import NOON, rows
from tests.stand_ins import make_live_api


@pytest.fixture
def fetch(spark, tmp_path):
    """Provide a function that runs a fetch and returns the landed event IDs and saved cursors.

    Event times and cursors are expressed as offsets in minutes from `NOON`.
    """

    def run_fetch(*minutes, failing_page=None):
        events = [
            {"event_id": n, "published_at": (NOON + timedelta(minutes=n)).isoformat()}
            for n in minutes
        ]

        def transport(url, *args):
            if not (query := dict(parse_qsl(urlsplit(url).query))):
                return Response(200, b"{}")
            start = datetime.fromisoformat(query["published_at__gte"])
            page = int(query.get("_cursor", 0))
            remaining = [
                event
                for event in events
                if datetime.fromisoformat(event["published_at"]) >= start
            ][2 * page :]
            body = {
                "data": remaining[:2],
                "cursor": str(page + 1) if remaining[2:] else None,
            }
            return Response(
                400 if page == failing_page else 200, json.dumps(body).encode()
            )

        orgs = spark.sql("SELECT 1L AS org_id")
        fetch_new_events(
            make_live_api(transport, tasks=1),
            orgs,
            IngestSettings(str(tmp_path)),
            since=NOON,
        )
        landed_ids = [
            int(event_id)
            for (event_id,) in rows(
                read_landed(spark, str(tmp_path / "events"), "event_id string")
            )
        ]
        cursors = [
            (ts - NOON) / timedelta(minutes=1)
            for _, ts in rows(get_cursor_table(spark, str(tmp_path)).read())
        ]
        return sorted(landed_ids), cursors

    return run_fetch


def test_each_run_ingests_new_events_and_advances_cursor(fetch):
    assert fetch(-1, 10, 20, 20) == ([10, 20], [20])
    assert fetch(-1, 10, 18, 20, 30) == ([10, 18, 20, 30], [30])


def test_pagination_failure_keeps_fetched_pages_without_advancing_cursor(fetch):
    assert fetch(30, 20, 10, failing_page=1) == ([20, 30], [])
    assert fetch(30, 20, 10) == ([10, 20, 30], [30])


@pytest.mark.parametrize(
    "step",
    [(Folder, "move_to"), (KeyedTable, "merge")],
    ids=["landing", "saving_cursors"],
)
def test_interrupted_run_does_not_lose_or_duplicate_events(fetch, monkeypatch, step):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, raise_interrupted)
        fetch(10)
    assert fetch(10, 20) == ([10, 20], [20])
