"""Neighbours, releases, corrections, new fields and folded stream state, against plain Python."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecask.operators.corrections import differing_records
from lakecask.operators.nearest import nearest_others
from lakecask.operators.release import release_groups
from lakecask.plans import directory_jobs
from lakecask.sources import published
from lakecask.streaming import pull_counts


def distances(lat, lon) -> np.ndarray:
    a, b = np.radians(lat), np.radians(lon)
    h = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a)[:, None] * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, h)))


def test_nearest_others_match_all_distances(spark):
    """A dense town, a sparse country, lone points, both poles, the 180-degree meridian and shared places."""
    rng = random.Random(8)
    points = [(50 + rng.gauss(0, 0.001), 8 + rng.gauss(0, 0.001)) for _ in range(400)]
    points += [(rng.uniform(30, 60), rng.uniform(-10, 30)) for _ in range(200)]
    points += [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (-89.9, -170.0), (10.0, 180.0), (10.0, -179.99), (-40.0, -100.0), (10.0, -180.0)]
    points += [(1.5, 1.5)] * 5 + [(0.0, 2.0), (-0.0, 2.0)]
    rows = [(f"p{i:04d}", *p) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "id string, lat double, lon double")
    found = {r.id: (r.nearest_id, r.distance_km) for r in nearest_others(table).collect()}
    far = distances(*np.array(points).T)
    np.fill_diagonal(far, np.inf)
    assert len(found) == len(rows)
    for i, (key, *_) in enumerate(rows):
        other, distance = found[key]
        assert other != key and distance == pytest.approx(far[i].min(), abs=1e-6)
        assert far[i][int(other[1:])] == pytest.approx(distance, abs=1e-6)
    assert nearest_others(table.limit(1)).count() == 0 and nearest_others(table.limit(0)).count() == 0
    assert {r.nearest_id for r in nearest_others(table.where("id in ('p0000', 'p0606')")).collect()} == {"p0000", "p0606"}


def test_release_accounts_for_every_row(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/listings.parquet").limit(3000)
    levels = (("country", "state", "city"), ("country", "state"), ("country",))
    found = release_groups(rows, levels, 7)
    assert found.agg(F.sum("listings")).first()[0] == rows.count()
    assert found.where("level is not null and listings < 7").count() == 0
    assert found.select("level").distinct().count() >= 3


def test_records_differ_by_value_not_by_notation(spark):
    fields = "id string, name string, latitude string"
    landed = spark.createDataFrame([("1", "a", "40.50"), ("2", None, "1e1"), ("3", "x", None), ("4", "x", "0"), ("5", "a ", "NaN"), (
        "6", "a", "1.")], fields)
    api = spark.createDataFrame([("1", "a", "40.5"), ("2", None, "10"), ("3", "", "0"), ("7", "x", "0"), ("5", "a", "nan"), ("6", "a", "+1.0")], fields)
    found = {(r.id, r.kind, tuple(r.fields)) for r in differing_records(landed, api, ["name", "latitude"], ["latitude"]).collect()}
    assert found == {("3", "differs", ("latitude", "name")), ("4", "not_in_api", ()), ("7", "not_landed", ()), ("5", "differs", ("latitude", "name"))}


def test_landed_records_are_compared_with_every_page(spark, sf001):
    listings, pages = (spark.read.parquet(f"{sf001}/{t}.parquet").toPandas() for t in ("listings", "listing_pages"))
    api = {}
    good = pages[pages.http_status == 200].sort_values("fetch_id").groupby("page").last()
    for body in good.sort_index().body:
        try:
            api |= {r["id"]: r for r in json.loads(body, parse_float=str, parse_int=str) if r.get("id")}
        except ValueError:
            pass
    landed = set(listings[listings.snapshot_date == listings.snapshot_date.max()].id.dropna())
    found = directory_jobs.reconcile_landed_with_api(spark, sf001).collect()
    assert {r.id for r in found if r.kind == "not_landed"} == set(api) - landed
    assert {r.id for r in found if r.kind == "not_in_api"} == landed - set(api)
    assert all(r.fields == sorted(r.fields) and bool(r.fields) == (r.kind == "differs") for r in found)


def test_history_takes_new_fields_and_keeps_its_files(spark, sf001, monkeypatch):
    kept = []
    append = directory_jobs.append_with_new_fields

    def watched(spark, table, path, fetch_log):
        files = lambda: {f"{d}/{n}": os.stat(f"{d}/{n}").st_mtime_ns for d, _, names in os.walk(path.removeprefix("file:")) for n in names if n.endswith(".parquet")}
        before = files()
        append(spark, table, path, fetch_log)
        kept.append((before, {f: t for f, t in files().items() if f in before}))

    monkeypatch.setattr(directory_jobs, "append_with_new_fields", watched)
    rows = directory_jobs.evolve_history_schema(spark, sf001)
    assert kept[0][0] and kept[0][0] == kept[0][1]
    last = rows.agg(F.max("snapshot_date")).first()[0]
    old, new = rows.where(F.col("snapshot_date") < last), rows.where(F.col("snapshot_date") == last)
    assert old.count() == spark.read.parquet(f"{sf001}/listings.parquet").where(F.col("snapshot_date") < last).count()
    assert old.where("updated_at is not null or tags is not null").count() == 0
    assert new.where("size(tags) > 0").count() > 0 and new.where("updated_at is not null").count() > 0


def test_a_stop_while_folding_changes_no_count(spark, sf001, scratch, monkeypatch):
    rows = spark.read.parquet(f"{sf001}/listings.parquet")
    stream = lambda: pull_counts.stream_pull_counts(spark, f"{scratch}/in", rows.schema, f"{scratch}/state", f"{scratch}/progress", 1)
    counts = lambda: sorted(map(tuple, pull_counts.pull_counts(spark, f"{scratch}/state").collect()))
    rows.where("id < '8'").repartition(3).write.parquet(f"{scratch}/in")
    stream()
    before = counts()
    with monkeypatch.context() as m:
        m.setattr(published, "_publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            pull_counts.fold_state(spark, f"{scratch}/state")
    assert counts() == before
    for _ in range(2):  # folding again changes nothing
        pull_counts.fold_state(spark, f"{scratch}/state")
        assert counts() == before
    rows.where("id >= '8' or id is null").write.mode("append").parquet(f"{scratch}/in")
    stream()
    want = rows.groupBy("snapshot_date").agg(F.count(F.lit(1)), F.count_distinct("id"), F.count_if(F.to_date("landed_at") > F.col("snapshot_date")))
    assert counts() == sorted(map(tuple, want.collect()))
