"""The paged API source: parallel fetching from files and the retry policy."""

from __future__ import annotations

import io
import os
import urllib.error

import pytest

from lakecask.sources import api


def test_reads_pages_in_parallel(spark, scratch):
    folder = f"{scratch}/pages"
    os.makedirs(folder)
    for p in range(1, 8):
        if p != 5:
            with open(f"{folder}/page-{p}.json", "w") as f:
                f.write(f'[{{"id": "{p}"}}]')
    df = api.read_api(spark, f"file://{folder}/page-{{page}}.json", 7, pages_per_partition=2,
                      attempts=2, backoff=0.01, failures="keep")
    assert df.rdd.getNumPartitions() == 4
    got = {r.page: (r.http_status, r.body) for r in df.collect()}
    assert got[5] == (404, None)
    assert got[3] == (200, '[{"id": "3"}]') and len(got) == 7
    with pytest.raises(Exception, match="page 5 failed"):
        api.read_api(spark, f"file://{folder}/page-{{page}}.json", 7, attempts=1).collect()


def test_reads_only_the_ranges_named(spark, scratch):
    folder = f"{scratch}/pages"
    os.makedirs(folder)
    for p in (2, 3, 4, 900000000):
        with open(f"{folder}/page-{p}.json", "w") as f:
            f.write("[]")
    df = api.read_api(spark, f"file://{folder}/page-{{page}}.json", "2-4,900000000-900000000", pages_per_partition=2)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.page for r in df.collect()) == [2, 3, 4, 900000000]


class _Resp(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *a):
        return False


def test_retries_transient_errors(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append(url)
        if len(calls) < 3:
            # Made-up rate-limit response for the test.
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"error": "slow down"}'))
        return _Resp(b"[]")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    status, attempts, _, body, error = api.fetch_page("http://example.invalid/p", 1, 3, 0.0)
    assert (status, attempts, body, error) == (200, 3, "[]", None)


def test_gives_up_after_attempts(monkeypatch):
    def fake_urlopen(url, timeout):
        raise urllib.error.HTTPError(url, 503, "Unavailable", {}, None)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    status, attempts, _, body, _ = api.fetch_page("http://example.invalid/p", 1, 3, 0.0)
    assert (status, attempts, body) == (503, 3, None)


def test_retry_delay_prefers_retry_after():
    assert api.retry_delay({"Retry-After": "2"}, 1, 0.5) == 2.0
    assert api.retry_delay({"Retry-After": "9999"}, 1, 0.5) == 9999.0
    assert api.retry_delay({"Retry-After": "Wed, 21 Oct 2026 07:28:00 GMT"}, 3, 0.5) == 2.0
    assert api.retry_delay(None, 2, 0.5) == 1.0
