"""Operators on small rows built in the tests, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from lakecask.functions.text import hash_value, name_key, normalize_type, phone_digits, website_host
from lakecask.operators.places import quarantine_reasons
from lakecask.operators.versions import pick_greatest
from lakecask.schema import LANDED_SCHEMA


def sha(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()


def test_hash_value_matches_hashlib(spark):
    values = ["abc", "", None, " ", "0", "São", "555-0100", "5550100"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.d for r in df.select("v", hash_value("v").alias("d")).collect()}
    assert got["abc"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert got[""] is None and got[None] is None
    for v in [" ", "0", "São", "555-0100", "5550100"]:
        assert got[v] == sha(v)
    assert got["555-0100"] != got["5550100"]


def test_hash_value_casts_numbers(spark):
    df = spark.createDataFrame([(12,)], "n int")
    assert df.select(hash_value("n").alias("d")).first().d == sha("12")


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "run_id long, dataset string, stage string, attempt int, "
                                       "started_at timestamp_ntz, finished_at timestamp_ntz, status string")


def test_pick_greatest_nulls_first(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("b", 2, None), ("b", 1, "z")],
                               "k string, o int, v string")
    got = {r.k: (r.o, r.v) for r in pick_greatest(df, ["k"], ["o", "v"]).collect()}
    assert got == {"a": (1, "x"), "b": (2, None)}


def test_text_normalisers(spark):
    # Made-up types, phones, addresses and names for the test.
    rows = [("Micro ", "(555) 010-0100", " HTTPS://WWW.Brew.Example:8080/x?y ", "  Red   Heron\tAles "),
            ("  ", "no digits", "brew.example", ""),
            (None, None, "http://www.", None),
            ("MICRO", "+1 555 0100100", "ftp://Ölbräu.example/#a", "ÖL")]
    df = spark.createDataFrame(rows, "t string, p string, w string, n string")
    got = df.select(normalize_type("t").alias("t"), phone_digits("p").alias("p"),
                    website_host("w").alias("w"), name_key("n").alias("n")).collect()
    assert [tuple(r) for r in got] == [
        ("micro", "5550100100", "brew.example", "red heron ales"),
        (None, None, None, None),
        (None, None, None, None),
        ("micro", "15550100100", "ölbräu.example", "öl"),
    ]


def test_quarantine_reasons_first_rule_and_one_copy_kept(spark):
    # Made-up landed rows: blank id, exact copies, blank name and broken coordinates.
    base = dict(zip([f.name for f in LANDED_SCHEMA.fields], [None] * 18))
    base.update(snapshot_date=dt.date(2026, 3, 31), landed_at=dt.datetime(2026, 3, 31, 1))

    def row(**kw):
        r = dict(base)
        r.update(kw)
        return tuple(r[f.name] for f in LANDED_SCHEMA.fields)

    rows = [row(id=" ", name="x"), row(id="a", name="x", latitude="1", longitude="2"),
            row(id="a", name="x", latitude="1", longitude="2"), row(id="b", name=" "),
            row(id="c", name="x", latitude="91", longitude="0"), row(id="d", name="x", latitude="0", longitude="0"),
            row(id="e", name="x", latitude="1,5", longitude="2"), row(id="f", name="x", latitude="", longitude="2")]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    got = sorted((r.id, r.reason or "") for r in quarantine_reasons(df).collect())
    assert got == sorted([(" ", "null_id"), ("a", ""), ("a", "repeated_row"), ("b", "missing_name"),
                          ("c", "bad_coordinates"), ("d", "bad_coordinates"), ("e", "bad_coordinates"),
                          ("f", "")])
