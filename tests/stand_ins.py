"""Fake transports and a fake clock for running fetch tasks without network access or real delays."""

from __future__ import annotations

import base64
import json
import os
import sys
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark import cloudpickle

from landfall.sources.client import Response
from landfall.sources.live import LiveApi
from tests.helpers import NOON

BASE_URL = "https://crm.example/api"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def key_of(org_id: int) -> str:
    """Return a fake API key for the org."""
    return f"made-up-key-{org_id}"


@dataclass
class FakeClock:
    now: float = 0.0

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def make_live_api(transport, **options) -> LiveApi:
    return LiveApi(
        BASE_URL, key_of, connect=lambda: transport, **{"clock": FakeClock(), **options}
    )


@dataclass
class ReplayTransport:
    """Replays each request's logged responses in attempt order, returning 404 for requests not in the log."""

    log: list[tuple]
    seen: Counter = field(default_factory=Counter)

    def __post_init__(self):
        self.attempts = defaultdict(list)
        for *request_key, _, _, _, status, body in sorted(
            set(self.log), key=lambda row: row[4]
        ):
            self.attempts[tuple(request_key)].append(
                Response(status, (body or "").encode())
            )

    def __call__(self, url, body, headers, read_timeout_s):
        org_id = int(
            base64.b64decode(headers["Authorization"].split()[1])
            .decode()
            .rstrip(":")
            .split("-")[-1]
        )
        request_key = (org_id, *self._identify(url, body))
        self.seen[request_key] += 1
        responses = self.attempts.get(request_key) or [Response(404)]
        return responses[min(self.seen[request_key], len(responses)) - 1]

    @staticmethod
    def _identify(url, body):
        path = urlsplit(url).path.split("/")[2:]
        query = dict(parse_qsl(urlsplit(url).query))
        if body:
            search = json.loads(body)
            return (
                "search",
                search["query"]["queries"][1]["condition"]["before"]["value"],
                search.get("cursor", ""),
            )
        key = query.get("lead_id", unquote(path[1]))
        return path[0], key, query.get("activity_at__lt") or query.get("_skip", "")


class ActivityHistoryTransport:
    """Serves pages of activities older than a timestamp cursor.

    Activity times are given as offsets in seconds from `NOON`. IDs are assigned newest first.
    """

    def __init__(self, *seconds: float):
        timestamps = [
            NOON + timedelta(seconds=offset) for offset in sorted(seconds, reverse=True)
        ]
        iso_timestamps = [ts.isoformat(timespec="microseconds") for ts in timestamps]
        self.records = [
            {"id": str(i), "activity_at": ts} for i, ts in enumerate(iso_timestamps)
        ]

    def __call__(self, url, body, headers, read_timeout_s):
        query = dict(parse_qsl(urlsplit(url).query))
        remaining = [
            record
            for record in self.records
            if record["activity_at"] < query.get("activity_at__lt", "9")
        ]
        page = {
            "data": remaining[: int(query["limit"])],
            "has_more": len(remaining) > int(query["limit"]),
        }
        return Response(200, json.dumps(page).encode())


@dataclass
class RecordingTransport:
    """Wraps a transport and logs each request URL to a directory shared by all tasks."""

    transport: object
    folder: Path

    def __call__(self, url, *details):
        with (self.folder / f"{os.getpid()}.urls").open("a") as log_file:
            log_file.write(url + "\n")
        return self.transport(url, *details)

    def urls(self) -> list[str]:
        return sorted(
            url
            for log_file in self.folder.glob("*.urls")
            for url in log_file.read_text().splitlines()
        )
