"""Repaired runs, overdue alerts and maintained gold counts across stops and repeated batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lakecask.plans.merge_jobs import current_directory
from lakecask.sources import published, tables
from lakecask.streaming import gold_upkeep, overdue


def expected_alerts(log):
    """The same alerts, run by run, in plain Python."""
    order = ["bronze", "silver", "silver_anom", "dataquality", "gold"]
    now, found = max(r.started_at for r in log), set()
    for r in log:
        if r.status == "succeeded" and r.stage in order[:-1]:
            follower, deadline = order[order.index(r.stage) + 1], r.started_at + overdue.LIMIT
            window = [x for x in log if (x.dataset, x.stage) == (r.dataset, follower) and r.started_at <= x.started_at <= deadline]
            if deadline < now and not any(x.status == "succeeded" for x in window):
                last = max(window, key=lambda x: (x.started_at, x.run_id), default=None)
                found.add((r.run_id, r.dataset, r.stage, follower, deadline, last and last.status))
    return found


def test_alerts_come_once_whatever_the_batches(spark, scratch):
    start = dt.datetime(2026, 1, 1, 23, 0)  # a made-up log: stages answer in time, too late, on the limit, or never
    rows = [("a", "bronze", 0, "succeeded"), ("a", "silver", 30, "succeeded"), ("b", "bronze", 1, "succeeded"), ("b", "silver", 5, "failed"),
            ("b", "silver", 32, "succeeded"), ("a", "silver_anom", 61, "succeeded"), ("a", "dataquality", 70, "failed"),
            ("a", "dataquality", 70, "running"), ("b", "silver_anom", 40, "succeeded"), ("a", "gold", 95, "succeeded"), ("c", "bronze", 96, "succeeded")]
    log = spark.createDataFrame([(i, d, s, start + dt.timedelta(minutes=m), status) for i, (d, s, m, status) in enumerate(rows)],
                                "run_id long, dataset string, stage string, started_at timestamp_ntz, status string")
    want = expected_alerts(log.collect())
    assert len(want) >= 3
    for name, cuts in (("whole", [200]), ("parts", [31, 62, 200])):
        path, since = f"{scratch}/{name}", -1
        for batch, until in enumerate(cuts):
            minute = F.lit(start) + F.lit(dt.timedelta(minutes=until))
            part = log.where((F.col("started_at") > F.lit(start + dt.timedelta(minutes=since))) & (F.col("started_at") <= minute))
            for _ in range(2):  # each batch runs again, as after a stop
                overdue.judge_batch(spark, part, batch, path)
            since = until
        found = [tuple(r) for r in overdue.alerts(spark, path).collect()]
        assert len(found) == len(want) and set(found) == want


def test_gold_follows_corrections_through_stops(spark, data_root, scratch, monkeypatch):
    folder = f"{data_root}/odd"
    changes = tables.listing_changes(spark, folder)
    gold_upkeep.initialise(current_directory(tables.listings(spark, folder)), scratch, 4)
    publish = published._publish
    for batch in range(2):
        part = changes.where(F.pmod(F.xxhash64("change_id", "changed_at"), F.lit(2)) == batch)
        for step in ("differences", "directory", "gold"):  # a stop before each of the three tables is published
            def stopped(spark, path, folders):
                if f"/{step}" in path.removeprefix(scratch):
                    raise OSError("stopped")
                publish(spark, path, folders)
            with monkeypatch.context() as m:
                m.setattr(published, "_publish", stopped)
                with pytest.raises(OSError):
                    gold_upkeep.apply_batch(spark, part, batch, scratch, 4)
        for _ in range(2):
            gold_upkeep.apply_batch(spark, part, batch, scratch, 4)
        directory = gold_upkeep.published.read_published(spark, f"{scratch}/directory", gold_upkeep.TARGET_SCHEMA).where("not deleted")
        want = directory.select("brewery_type", F.expr("nullif(country, '')"), F.expr("nullif(state, '')")).toDF(*gold_upkeep.DIMS)
        got = sorted(map(str, gold_upkeep.gold_counts(spark, scratch).collect()))
        assert got == sorted(map(str, want.groupBy(*gold_upkeep.DIMS).agg(F.count(F.lit(1)).alias("aggregated")).collect()))
