"""Property tests for overlapping timestamp cursors across histories, page sizes and split settings."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.sources.client import RateLimitedClient, Response
from landfall.sources.endpoints import ACTIVITY
from landfall.sources.pager import Pager, ChainSegment
from tests.stand_ins import BASE_URL, ActivityHistoryTransport, FakeClock, key_of

SECONDS = (
    st.integers(0, 30)
    | st.integers(0, 10).map(lambda micros: micros / 1e6)
    | st.integers(0, 10**9)
)


def fetch_all(transport, page_size, **split_options):
    """Return the sorted fetched IDs, excluding flagged duplicates, and the stop reasons of all chain segments."""
    pager = Pager(ACTIVITY, overlap=True, **split_options)
    client = RateLimitedClient(transport, key_of(1), 0.0, clock=FakeClock())
    pending_segments = [ChainSegment()]
    ids = []
    stop_reasons = set()
    while pending_segments:
        for page in pager.follow(
            client,
            f"{BASE_URL}/activity/?limit={page_size}",
            None,
            pending_segments.pop(),
        ):
            records = enumerate(json.loads(page["body"])["data"])
            ids += [
                int(record["id"])
                for position, record in records
                if position not in page.get("repeats", ())
            ]
            pending_segments += page.get("rest", [])
        stop_reasons.add(page["ending"])
    return sorted(ids), stop_reasons


@settings(max_examples=300, deadline=None, database=None)
@given(
    seconds=st.lists(SECONDS, max_size=60),
    page_size=st.integers(1, 8),
    split_after=st.integers(1, 4),
    split_into=st.integers(2, 5),
)
def test_every_record_is_fetched_exactly_once(
    seconds, page_size, split_after, split_into
):
    result = fetch_all(
        ActivityHistoryTransport(*seconds),
        page_size,
        split_after=split_after,
        split_into=split_into,
    )
    assert result == (list(range(len(seconds))), {"complete"})


def test_only_ties_beyond_max_page_size_are_lost_and_truncation_is_reported():
    assert fetch_all(ActivityHistoryTransport(9, *[7] * 130, 6), page_size=10) == (
        [*range(101), 131],
        {"truncated"},
    )


def test_fetch_terminates_when_api_ignores_cursor():
    body = json.dumps(
        {"data": ActivityHistoryTransport(3, 2).records, "has_more": True}
    ).encode()
    result = fetch_all(lambda *request: Response(200, body), page_size=2, split_after=1)
    assert result == ([0, 0, 0, 0, 1], {"stuck_cursor"})
