"""Page-body jobs against plain-Python statements of the same results."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from lakecask.plans import page_jobs
from tests.conftest import assert_same_rows
from tests.pages_reference import API, counted, kind, load_pages, text


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def sf001(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def pages(sf001):
    return load_pages(sf001)


def test_fetch_summary_matches_sql(spark, sf001):
    assert_same_rows(page_jobs.page_fetch_summary(spark, sf001), page_jobs.PAGE_FETCH_SUMMARY_SQL, sf001)


def test_retry_report_matches_sql(spark, sf001):
    assert_same_rows(page_jobs.page_retry_report(spark, sf001), page_jobs.PAGE_RETRY_REPORT_SQL, sf001)


def test_land_bronze_snapshot_keeps_every_element(spark, sf001, pages):
    expected = Counter()
    for p in counted(pages).values():
        k, doc = kind(p["body"])
        if k != "array":
            continue
        plain = json.loads(p["body"])
        for i, el in enumerate(doc):
            ident = text(el.get("id")) if isinstance(el, dict) else None
            expected[(p["page"], i, ident, json.dumps(plain[i], sort_keys=True))] += 1
    got = Counter()
    for r in page_jobs.land_bronze_snapshot(spark, sf001).collect():
        got[(r.page, r.position, r.id, json.dumps(json.loads(r.record), sort_keys=True))] += 1
    assert got == expected


def test_parse_api_pages_keeps_number_text(spark, sf001, pages):
    expected = Counter()
    for p in pages:
        if p["http_status"] != 200:
            continue
        k, doc = kind(p["body"])
        if k != "array":
            continue
        for i, el in enumerate(doc):
            if isinstance(el, dict):
                expected[(p["fetch_id"], p["page"], i) + tuple(text(el.get(f)) for f in API)] += 1
    got = Counter(tuple(r) for r in page_jobs.parse_api_pages(spark, sf001).collect())
    assert got == expected


def test_corrupt_page_report(spark, sf001, pages):
    ok = [p for p in pages if p["http_status"] == 200]
    good_pages = Counter(p["page"] for p in ok if kind(p["body"])[0] == "array")
    expected = set()
    for p in ok:
        if kind(p["body"])[0] != "array":
            expected.add((p["fetch_id"], p["page"], p["fetched_at"],
                          None if p["body"] is None else len(p["body"]), good_pages[p["page"]] > 0))
    got = {tuple(r) for r in page_jobs.corrupt_page_report(spark, sf001).collect()}
    assert got == expected


def test_page_record_counts(spark, sf001, pages):
    expected = set()
    for p in counted(pages).values():
        k, doc = kind(p["body"])
        if k != "array":
            continue
        ids = [el.get("id") if isinstance(el, dict) else None for el in doc]
        expected.add((p["page"], p["fetch_id"], len(doc), sum(i is None for i in ids),
                      len({text(i) for i in ids if i is not None}), len(doc) < p["per_page"]))
    got = {tuple(r) for r in page_jobs.page_record_counts(spark, sf001).collect()}
    assert got == expected


def test_schema_drift_report(spark, sf001, pages):
    present, types, total = Counter(), {}, 0
    for p in counted(pages).values():
        k, doc = kind(p["body"])
        if k != "array":
            continue
        for el in doc:
            total += 1
            if isinstance(el, dict):
                for f, v in el.items():
                    present[f] += 1
                    t = ("null" if v is None else "boolean" if isinstance(v, bool)
                         else "string" if type(v) is str else "array" if isinstance(v, list)
                         else "object" if isinstance(v, dict) else "number")
                    types.setdefault(f, set()).add(t)
    fields = set(present) | set(API)
    expected = {(f, present[f], total - present[f], tuple(sorted(types.get(f, ()))), f in API)
                for f in fields}
    got = {(r.field, r.present, r.missing, tuple(r.json_types), r.declared)
           for r in page_jobs.schema_drift_report(spark, sf001).collect()}
    assert got == expected


def test_conform_to_schema_columns(spark, sf001):
    df = page_jobs.conform_to_schema(spark, sf001)
    assert df.columns == ["page", "position", *API]
    assert all(t == "string" for _, t in df.dtypes[2:])
