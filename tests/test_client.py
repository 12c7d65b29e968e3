"""Unit tests for individual API requests, without Spark. All keys and secrets are fake."""

import base64
from itertools import pairwise
from types import SimpleNamespace

import pytest
import urllib3

from landfall.sources.client import RateLimitedClient, Response, http_transport
from landfall.sources.credentials import FileKeyProvider, parse_api_key
from tests.stand_ins import FakeClock


def make_stubbed_client(*responses, interval_s=0.0):
    clock = FakeClock()
    calls = []
    pending_responses = list(responses)

    def transport(url, body, headers, read_timeout_s):
        calls.append(SimpleNamespace(at=clock.now, headers=headers))
        return pending_responses.pop(0)

    return RateLimitedClient(transport, "made-up-key", interval_s, clock=clock), calls


def test_exponential_backoff_with_jitter_stops_after_seven_attempts():
    client, calls = make_stubbed_client(*[Response(500)] * 8)
    assert client.send("url", None, 1) == (Response(500), 7)
    jitter_factors = [
        (curr.at - prev.at) / delay
        for (prev, curr), delay in zip(pairwise(calls), [0.5, 1, 2, 4, 8, 16])
    ]
    assert (
        all(0.5 <= factor <= 1.5 for factor in jitter_factors)
        and len(set(jitter_factors)) > 1
    )


@pytest.mark.parametrize(
    ("status", "n_attempts"),
    [(429, 2), (503, 2), (None, 2), (404, 1), (302, 1), (200, 1)],
)
def test_retries_only_transient_failures(status, n_attempts):
    client, _ = make_stubbed_client(Response(status), Response(200))
    assert client.send("url", None, 1)[1] == n_attempts


def test_waits_for_full_retry_after_delay():
    client, calls = make_stubbed_client(
        Response(429, retry_after_s=20), Response(429, retry_after_s=800), Response(200)
    )
    client.send("url", None, 1)
    assert [call.at for call in calls] == [0, 20, 820]


def test_requests_fail_fast_until_long_retry_after_expires():
    client, calls = make_stubbed_client(
        Response(429, retry_after_s=7200), Response(200)
    )
    throttled = [client.send("url", None, 1) for _ in range(2)]
    assert [(response.status, n_attempts) for response, n_attempts in throttled] == [
        (429, 1),
        (429, 0),
    ]
    client.clock.sleep(7200)
    assert client.send("url", None, 1) == (Response(200), 1)
    assert [call.at for call in calls] == [0, 7200]


def test_retries_count_against_the_rate_limit():
    client, calls = make_stubbed_client(
        Response(200), Response(429), Response(200), interval_s=5
    )
    client.send("url", None, 1)
    client.send("url", None, 1)
    assert [call.at for call in calls] == [0, 5, 10]


def test_api_key_is_sent_as_basic_auth_and_redacted_elsewhere():
    client, calls = make_stubbed_client(Response(200))
    client.send("url", None, 1)
    token = base64.b64encode(b"made-up-key:")
    assert calls[0].headers["Authorization"] == f"Basic {token.decode()}"
    assert (
        client.error_head(Response(401, b"bad made-up-key in " + token))
        == b"bad *** in ***"
    )
    assert "made-up-key" not in repr(client)


def test_http_transport_sets_timeouts_and_returns_none_status_on_failure(monkeypatch):
    sent_requests = []

    def fake_request(pool, method, url, **options):
        sent_requests.append(
            (
                method,
                options["body"],
                options["redirect"],
                options["timeout"].read_timeout,
            )
        )
        if "slow" in url:
            raise urllib3.exceptions.ReadTimeoutError(None, url, "timed out")
        return urllib3.HTTPResponse(b"wait", {"Retry-After": "3"}, 429)

    monkeypatch.setattr(urllib3.PoolManager, "request", fake_request)
    send = http_transport()
    assert send("https://crm.example/", "{}", {}, 60) == Response(429, b"wait", 3.0)
    assert send("https://crm.example/slow", None, {}, 30) == Response(
        None, b"ReadTimeoutError"
    )
    assert sent_requests == [("POST", b"{}", False, 60), ("GET", None, False, 30)]


@pytest.mark.parametrize(
    "secret",
    ["k", " 'k'\n", '"k"', "k:", '{"api_key":"k"}', '{"api_key":"","API_KEY":" k:"}'],
)
def test_parse_api_key_accepts_supported_secret_formats(secret):
    assert parse_api_key(secret) == "k"


@pytest.mark.parametrize("secret", ["", '""', ":", '{"other": "k"}', '{"api_key": "k'])
def test_parse_api_key_returns_none_for_missing_or_malformed_key(secret):
    assert parse_api_key(secret) is None


def test_file_key_provider_reads_one_file_per_org(tmp_path):
    (tmp_path / "7.json").write_text('{"api_key": "made-up-key"}')
    key_provider = FileKeyProvider(str(tmp_path / "{org_id}.json"))
    assert (key_provider(7), key_provider(8)) == ("made-up-key", None)
