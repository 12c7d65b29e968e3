"""Pagination of a single page chain within a fetch task."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count, pairwise
from typing import NamedTuple
from urllib.parse import urlencode

from landfall.functions.times import as_utc
from landfall.sources.client import RateLimitedClient, Response
from landfall.sources.endpoints import (
    Endpoint,
    RawJsonNumber,
    Page,
    get_page_records,
    value_text,
)

_MAX_SEGMENT_DURATION = timedelta(days=365)


class ChainSegment(NamedTuple):
    """A time range of a chain, from `cursor` back to the lower bound `floor`, or to the end if `floor` is None.

    `order` is the segment's sort key. `seen` holds the keys of records already fetched at its starting timestamp.
    """

    cursor: str = ""
    floor: str | None = None
    order: Sequence[int] = ()
    seen: Sequence[str] = ()


@dataclass(frozen=True)
class Pager:
    """Paginates the chains of a single endpoint.

    With `overlap`, each time cursor is shifted just past its timestamp so that the next page includes the records
    tied at the boundary. If one timestamp fills a page, that page is requested again at the maximum page size.
    A chain still incomplete after `split_after` pages is split into `split_into` time segments, which other tasks
    can fetch in parallel.
    """

    endpoint: Endpoint
    max_pages: int | None = None
    overlap: bool = False
    split_after: int = 100
    split_into: int = 8

    def follow(
        self,
        client: RateLimitedClient,
        url: str,
        body: str | None,
        segment: ChainSegment = ChainSegment(),
    ) -> Iterator[dict]:
        """Yield one row per request. The last row has the `ending`, plus any remaining segments in `rest`.

        A page's `repeats` lists the positions of duplicate records caused solely by overlapping.
        """
        cursor = segment.cursor
        lower_bound = _parse_timestamp(segment.floor)
        seen_keys = Counter(segment.seen)
        visited_cursors = set()
        first_boundary_ts = None
        skipped_ties = False
        request_url = url
        max_size_url = self._at_largest_size(url)
        for page_no in count():
            response, n_attempts = client.send(
                *self._at_cursor(request_url, body, cursor),
                self.endpoint.read_timeout_s,
            )
            row = {
                "page_no": page_no,
                "request_cursor": cursor,
                "status": response.status,
                "n_attempts": n_attempts,
            }
            page = _decode_page(response)
            if page is None:
                yield row | {
                    "error_head": client.error_head(response),
                    "ending": "request_failed",
                }
                return
            visited_cursors.add(cursor)
            next_cursor = self.endpoint.paging.next_cursor(page, cursor)
            next_url = url
            boundary_ts = _parse_timestamp(next_cursor) if self.overlap else None
            if boundary_ts or seen_keys or lower_bound:
                row["repeats"], seen_keys = self._repeats(
                    get_page_records(page), seen_keys, boundary_ts, lower_bound
                )
            if boundary_ts:
                first_boundary_ts = first_boundary_ts or boundary_ts
                if lower_bound and boundary_ts < lower_bound:
                    next_cursor = None
                elif (
                    _inclusive_cursor(boundary_ts) == cursor
                    and request_url != max_size_url
                ):
                    visited_cursors.remove(cursor)
                    next_cursor, next_url = cursor, max_size_url
                elif _inclusive_cursor(boundary_ts) == cursor:
                    # One timestamp fills even the largest page. Refetching would return the same page, so skip past it.
                    skipped_ties = True
                elif (
                    page_no + 1 >= self.split_after
                    and boundary_ts < first_boundary_ts
                    and self.max_pages is None
                ):
                    next_cursor, row["rest"] = None, self._split(
                        segment, boundary_ts, first_boundary_ts - boundary_ts, seen_keys
                    )
                else:
                    next_cursor = _inclusive_cursor(boundary_ts)
            ending = self._ending(page, next_cursor, visited_cursors, page_no)
            yield row | {
                "n_records": (
                    len(get_page_records(page)) if self.endpoint.is_paged else 1
                ),
                "body": response.body.decode(),
                "ending": (
                    "truncated" if skipped_ties and ending == "complete" else ending
                ),
            }
            if ending:
                return
            cursor, request_url = next_cursor, next_url

    def _repeats(
        self,
        records: list[dict],
        seen_keys: Counter[str],
        boundary_ts: datetime | None,
        lower_bound: datetime | None,
    ) -> tuple[list[int], Counter[str]]:
        """Return the positions of records already seen or in the next segment, and the key counts at `boundary_ts`."""
        duplicate_positions = []
        expected_duplicates = seen_keys.copy()
        boundary_keys = Counter()
        is_below_bound = False
        for position, record in enumerate(records):
            record_ts = _parse_timestamp(self.endpoint.paging.time_of(record))
            dedup_key = (
                f"{record_ts} {value_text(record.get('id')) or value_text(record)}"
            )
            if record_ts and lower_bound:
                is_below_bound = record_ts < lower_bound
            if expected_duplicates[dedup_key] > 0 or is_below_bound:
                expected_duplicates[dedup_key] -= 1
                duplicate_positions.append(position)
            if record_ts and record_ts == boundary_ts:
                boundary_keys[dedup_key] += 1
        return duplicate_positions, boundary_keys

    def _at_largest_size(self, url: str) -> str:
        size_param = self.endpoint.size_parameter
        return (
            re.sub(
                rf"(?<=[?&]{re.escape(size_param)}=)\d+",
                str(self.endpoint.max_page_size),
                url,
            )
            if size_param
            else url
        )

    def _at_cursor(
        self, url: str, body: str | None, cursor: str
    ) -> tuple[str, str | None]:
        if not cursor:
            return url, body
        cursor_params = {self.endpoint.paging.parameter: cursor}
        if body is not None:
            return url, json.dumps(json.loads(body) | cursor_params)
        return f"{url}{'&' if '?' in url else '?'}{urlencode(cursor_params)}", None

    def _ending(
        self,
        page: Page,
        next_cursor: str | None,
        visited_cursors: set[str],
        page_no: int,
    ) -> str | None:
        object_type = self.endpoint.searches_for
        if object_type and any(
            hit.get("__object_type") == object_type and hit.get("id") in (None, "")
            for hit in get_page_records(page)
        ):
            return "blank_id"
        if not next_cursor:
            return "complete" if next_cursor is None else "no_cursor"
        if next_cursor in visited_cursors:
            return "stuck_cursor"
        return "truncated" if page_no + 1 == self.max_pages else None

    def _split(
        self,
        segment: ChainSegment,
        boundary_ts: datetime,
        fetched_span: timedelta,
        seen_keys: Counter[str],
    ) -> list[ChainSegment]:
        """Split the remaining range into equal segments. With no lower bound, size them by the span fetched so far."""
        lower_bound = _parse_timestamp(segment.floor)
        duration = (
            (boundary_ts - lower_bound) / self.split_into
            if lower_bound
            else min(fetched_span, _MAX_SEGMENT_DURATION)
        )
        bounds = [
            _format_timestamp(boundary_ts - duration * index)
            for index in range(1, self.split_into)
        ]
        return [
            ChainSegment(
                *span,
                (*segment.order, index),
                () if index else tuple(seen_keys.elements()),
            )
            for index, span in enumerate(
                pairwise([_inclusive_cursor(boundary_ts), *bounds, segment.floor])
            )
        ]


def _decode_page(response: Response) -> Page | None:
    """Parse a successful response into a page, or return None. NaN and Infinity are rejected, as in strict JSON."""
    if response.status is not None and response.status < 300:
        with suppress(ValueError, RecursionError):
            page = json.loads(
                response.body.decode(),
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
                parse_constant=int,
            )
            return page if isinstance(page, dict) else None
    return None


def _parse_timestamp(timestamp_str: str | None) -> datetime | None:
    """Parse an ISO timestamp to UTC. Return None if it is invalid or too near the datetime limits for arithmetic."""
    with suppress(ValueError, OverflowError):
        instant = as_utc(datetime.fromisoformat(timestamp_str or ""))
        return instant if 1000 <= instant.year < 9999 else None
    return None


def _format_timestamp(instant: datetime) -> str:
    return instant.isoformat(timespec="microseconds")


def _inclusive_cursor(instant: datetime) -> str:
    """Return the cursor that makes an exclusive "before" filter include `instant`."""
    return _format_timestamp(instant + timedelta(microseconds=1))
