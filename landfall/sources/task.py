"""The function that each fetch task runs on its partition of the requests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass

import pyarrow as pa

from landfall.sources.client import CONNECTIONS_PER_TASK, RateLimitedClient, Transport
from landfall.sources.pager import Pager, ChainSegment

_BATCH_ROWS = 1_000
_BATCH_CHARACTERS = 8_000_000


@dataclass(frozen=True)
class FetchTask:
    """Maps request batches to response batches. API keys are sent only to URLs with a `trusted` prefix."""

    pager: Pager
    connect: Callable[[], Transport]
    api_key: Callable[[int], str | None]
    open_lane: Callable[[Transport, str, float], RateLimitedClient]
    trusted: tuple[str, ...]
    schema: pa.Schema

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield responses to Spark in small batches, so a task never holds a full history in memory."""
        rows, n_chars = [], 0
        for row in self._steps(batches):
            rows.append(row)
            n_chars += len(row.get("body", ""))
            if len(rows) >= _BATCH_ROWS or n_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, n_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _steps(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        transport = self.connect()
        clients: dict[tuple[int, int], RateLimitedClient] = {}
        for batch in batches:
            queues = defaultdict(list)
            for request in batch.to_pylist():
                queues[request["org_id"], request["_lane"]].append(request)
            for org_id, client_index in queues.keys() - clients.keys():
                interval_s = queues[org_id, client_index][0]["_interval_s"]
                clients[org_id, client_index] = self.open_lane(
                    transport, self.api_key(org_id) or "", interval_s
                )
            yield from _run_concurrently(
                [
                    self._follow(clients[key], requests)
                    for key, requests in queues.items()
                ]
            )

    def _follow(
        self, client: RateLimitedClient, requests: Iterable[dict]
    ) -> Iterator[dict]:
        for request in requests:
            url = request["url"] or ""
            if client.api_key and url.startswith(self.trusted):
                rows = self.pager.follow(
                    client,
                    url,
                    request["_sent"],
                    ChainSegment(**request["_stretch"] or {}),
                )
            else:
                reason = (
                    b"not sent: unknown host"
                    if client.api_key
                    else b"not sent: no API key"
                )
                rows = [
                    {
                        "page_no": 0,
                        "n_attempts": 0,
                        "error_head": reason,
                        "ending": "request_failed",
                    }
                ]
            yield from (
                request | row | {"_throttled": client.n_throttled > 0} for row in rows
            )


def _run_concurrently(iterators: Iterable[Iterator[dict]]) -> Iterator[dict]:
    """Yield rows from all iterators as they arrive, so one client's latency, rate limit or backoff blocks no others."""
    with ThreadPoolExecutor(CONNECTIONS_PER_TASK) as pool:
        pending = {
            pool.submit(next, iterator, None): iterator for iterator in iterators
        }
        while pending:
            for future in wait(pending, return_when=FIRST_COMPLETED).done:
                iterator, row = pending.pop(future), future.result()
                if row is not None:
                    pending[pool.submit(next, iterator, None)] = iterator
                    yield row
