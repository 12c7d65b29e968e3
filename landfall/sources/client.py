"""HTTP client for fetch tasks, with authentication, rate limiting and retries."""

from __future__ import annotations

import base64
import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import urllib3

from landfall.sources.responses import ERROR_HEAD_BYTES, RetryPolicy

CONNECTIONS_PER_TASK = 32
CONNECT_TIMEOUT_S = 10.0
# If Retry-After exceeds this, the client fails requests fast until it expires, leaving them for a later run to retry.
MAX_WAIT_S = 900.0


class Response(NamedTuple):
    """The result of an HTTP request. `status` is None if no response was received."""

    status: int | None
    body: bytes = b""
    retry_after_s: float = 0.0


class Clock(Protocol):
    def monotonic(self) -> float: ...

    def sleep(self, seconds: float, /) -> None: ...


# Sends one request, given its URL, JSON body (None for a GET), headers and read timeout.
# Must be thread-safe, because a task's lanes call it concurrently.
Transport = Callable[[str, str | None, Mapping[str, str], float], Response]


def http_transport() -> Transport:
    """Create a transport with its own connection pool. Redirects are disabled so API keys can't leak to other hosts."""
    pool = urllib3.PoolManager(maxsize=CONNECTIONS_PER_TASK, retries=False)

    def send(
        url: str, body: str | None, headers: Mapping[str, str], read_timeout_s: float
    ) -> Response:
        method, data = ("GET", None) if body is None else ("POST", body.encode())
        timeout = urllib3.Timeout(connect=CONNECT_TIMEOUT_S, read=read_timeout_s)
        try:
            response = pool.request(
                method, url, body=data, headers=headers, timeout=timeout, redirect=False
            )
        except urllib3.exceptions.HTTPError as error:
            return Response(None, type(error).__name__.encode())
        retry_after = response.headers.get("Retry-After", "")
        return Response(
            response.status,
            response.data,
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )

    return send


@dataclass
class RateLimitedClient:
    """Sequential client for one of an org's lanes. Starts at most one request per `interval_s`, including retries."""

    transport: Transport
    api_key: str = field(repr=False)
    interval_s: float
    retry: RetryPolicy = RetryPolicy()
    clock: Clock = time
    n_throttled: int = 0
    _free_at: float = float("-inf")
    _closed_until: float = float("-inf")

    def send(
        self, url: str, body: str | None, read_timeout_s: float
    ) -> tuple[Response, int]:
        """Send a request, retrying on transport errors, 429 and 5xx. Return the final response and attempt count."""
        if self.clock.monotonic() < self._closed_until:
            return Response(429, b"not sent: the service asked for a longer pause"), 0
        headers = {
            "Authorization": f"Basic {self._token()}",
            "Accept": "application/json",
            "Content-Type": "application/json",
            "User-Agent": "landfall",
        }
        for n_attempts, backoff_s in enumerate([*self.retry.waits_s(), 0.0], start=1):
            self.clock.sleep(max(0.0, self._free_at - self.clock.monotonic()))
            self._free_at = self.clock.monotonic() + self.interval_s
            response = self.transport(url, body, headers, read_timeout_s)
            if response.status not in (None, 429) and response.status < 500:
                break
            self.n_throttled += response.status == 429
            if response.retry_after_s > MAX_WAIT_S:
                self._closed_until = self.clock.monotonic() + response.retry_after_s
                break
            retry_delay_s = max(
                backoff_s * random.uniform(0.5, 1.5), response.retry_after_s
            )
            self._free_at = max(self._free_at, self.clock.monotonic() + retry_delay_s)
        return response, n_attempts

    def error_head(self, response: Response) -> bytes:
        """Return the truncated error body, redacting the API key in case the service echoes it."""
        redacted_body = response.body.replace(self._token().encode(), b"***").replace(
            self.api_key.encode(), b"***"
        )
        return redacted_body[:ERROR_HEAD_BYTES]

    def _token(self) -> str:
        """Encode HTTP Basic credentials with the API key as the username and an empty password."""
        return base64.b64encode(f"{self.api_key}:".encode()).decode()
