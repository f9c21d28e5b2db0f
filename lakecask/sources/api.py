"""A readable data source over a paged directory API, fetched in parallel on executors.

``spark.read.format("directory_api")`` splits the page numbers into ranges, one
input partition per range, and each task fetches its pages with a timeout,
retrying 429 and 5xx responses after the server's Retry-After or else with
exponential back-off. A page that still fails then fails the read and is named. Every fetched page is
one row with its final status, the attempts it took and the raw body, ready for
``functions.json_pages.explode_bodies``.

Options:
    url                  page URL template with ``{page}`` and optionally ``{per_page}``
    pages                number of pages to fetch (1..pages), or the ranges to fetch, such as ``1-40,43-90``
    per_page             records per page (default 50)
    pages_per_partition  pages per task (default 8)
    timeout              seconds per request (default 10)
    attempts             tries per page (default 3)
    backoff              first retry delay in seconds, doubled each retry (default 0.5)
    failures             ``raise`` (default), or ``keep`` to get failed pages as rows

Task retries refetch their pages, so land the fetched rows once (for example
with ``land_raw``) and read the landed copy afterwards.
"""

from __future__ import annotations

import http.client
import time
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..runtime import ship_package

FETCH_SCHEMA = "page int, http_status int, attempts int, elapsed_ms int, body string, error string"
RETRY_STATUSES = {429, 500, 502, 503, 504}


class PageFailed(RuntimeError):
    """A page couldn't be fetched, so the pull isn't whole."""


class PageRange(InputPartition):
    """Pages ``first`` to ``last`` inclusive, fetched by one task."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def page_ranges(pages: str) -> list[tuple[int, int]]:
    """The first and last page of each range that the option ``pages`` names."""
    if pages.isdecimal():
        return [(1, int(pages))]
    return [(int(first), int(last)) for first, last in (r.split("-") for r in pages.split(","))]


def retry_delay(headers, attempt: int, backoff: float) -> float:
    """Seconds to wait before the next try: the server's Retry-After (in seconds)
    when it sends one, else exponential back-off."""
    value = headers.get("Retry-After") if headers is not None else None
    try:
        return max(float(value), 0.0)
    except (TypeError, ValueError):
        return backoff * (2 ** (attempt - 1))


def fetch_page(url: str, timeout: float, attempts: int, backoff: float):
    """(status, attempts, elapsed_ms, body, error) of one page, retrying transient errors."""
    import urllib.error
    import urllib.request

    status, body, error, started = None, None, None, time.monotonic()
    for attempt in range(1, attempts + 1):
        headers = None
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read().decode("utf-8")
                error = None
        except urllib.error.HTTPError as e:
            status, error, headers = e.code, str(e), e.headers
            body = (e.read().decode("utf-8", "replace") if e.fp is not None else "") or None
        except urllib.error.URLError as e:
            missing = isinstance(e.reason, FileNotFoundError)
            status, body, error = (404 if missing else None), None, str(e.reason)
            if missing:
                break
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as e:  # cut off while it was read
            status, body, error = None, None, f"{type(e).__name__}: {e}"
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < attempts:
            time.sleep(retry_delay(headers, attempt, backoff))
    elapsed = int((time.monotonic() - started) * 1000)
    return status, attempt, elapsed, body, error


class DirectoryApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.pages = page_ranges(options["pages"])
        self.per_page = int(options.get("per_page", 50))
        self.chunk = max(1, int(options.get("pages_per_partition", 8)))
        self.timeout = float(options.get("timeout", 10))
        self.attempts = max(1, int(options.get("attempts", 3)))
        self.backoff = float(options.get("backoff", 0.5))
        self.keep_failures = options.get("failures", "raise") == "keep"

    def partitions(self):
        return [PageRange(p, min(p + self.chunk - 1, last))
                for first, last in self.pages for p in range(first, last + 1, self.chunk)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            url = self.url.format(page=page, per_page=self.per_page)
            status, tries, elapsed, body, error = fetch_page(url, self.timeout, self.attempts, self.backoff)
            if status != 200 and not self.keep_failures:
                raise PageFailed(f"page {page} failed after {tries} tries with status {status}: {error}")
            yield page, status, tries, elapsed, body, error


class DirectoryApiSource(DataSource):
    """Paged directory API as a batch data source (see module docstring for options)."""

    @classmethod
    def name(cls) -> str:
        return "directory_api"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return DirectoryApiReader(self.options)


def read_api(spark: SparkSession, url: str, pages: int | str, **options) -> DataFrame:
    """Fetch pages 1..``pages`` of ``url``, or the ranges it names, in parallel; one row per page."""
    ship_package(spark)
    spark.dataSource.register(DirectoryApiSource)
    reader = spark.read.format("directory_api").option("url", url).option("pages", str(pages))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
