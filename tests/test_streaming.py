"""Streaming jobs fed in several batches, out of order and across restarts,
against the batch result over the whole table."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakecask.plans.merge_jobs import current_directory, merge_into_table, merge_listing_changes
from lakecask.schema import API_FIELDS, PARTITION_COLUMNS, SILVER_SCHEMA
from lakecask.sources import published, tables
from lakecask.streaming import bronze_ingest, change_merge, pull_counts, run_status


def split_table(src: str, folder: str, parts: int, seed: int = 7):
    """Write the rows of ``src`` shuffled into ``parts`` files; returns the file paths."""
    t = pq.read_table(src)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for i in range(parts):
        chunk = t.take(idx[i::parts])
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_change_merge_in_batches_with_restart(spark, scratch, tables_dir):
    import os
    src = f"{scratch}/changes"
    os.makedirs(src)
    schema = tables.listing_changes(spark, tables_dir).schema
    files = split_table(f"{tables_dir}/listing_changes.parquet", f"{scratch}", 4)
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    change_merge.initialise_target(current_directory(tables.listings(spark, tables_dir)), target, 8)
    for i, f in enumerate(files):
        os.rename(f, f"{src}/{os.path.basename(f)}")
        if i in (1, 3):  # a stop and a restart after the second and the last file
            change_merge.stream_changes(spark, src, schema, target, ckpt, buckets=8, files_per_batch=1)
    cols = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
            "postal_code", "longitude", "latitude", "phone", "website_url", "street", "country", "state"]
    got = Counter(tuple(r) for r in change_merge.current_records(spark, target).select(*cols).collect())
    want = Counter(tuple(r) for r in merge_listing_changes(spark, tables_dir).select(*cols).collect())
    assert got == want


def test_pull_counts_and_run_status_in_batches(spark, scratch, tables_dir):
    import os
    src = f"{scratch}/listings"
    os.makedirs(src)
    for f in split_table(f"{tables_dir}/listings.parquet", scratch, 3):
        os.rename(f, f"{src}/{os.path.basename(f)}")
    schema = tables.listings(spark, tables_dir).schema
    pull_counts.stream_pull_counts(spark, src, schema, f"{scratch}/state", f"{scratch}/ck1", files_per_batch=1,
                                   updates_path=f"{scratch}/updates")
    got = {r.snapshot_date: (r.rows, r.listings, r.late_rows)
           for r in pull_counts.pull_counts(spark, f"{scratch}/state").collect()}
    ls = tables.listings(spark, tables_dir)
    want = {r.snapshot_date: (r.rows, r.listings, r.late_rows) for r in ls.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("listings"),
        F.count_if(F.to_date("landed_at") > F.col("snapshot_date")).alias("late_rows")).collect()}
    assert got == want
    # Every batch emitted totals for the pulls it touched; the last emission of each pull is final.
    updates = spark.read.parquet(f"{scratch}/updates")
    last = {r.snapshot_date: (r.rows, r.listings, r.late_rows) for r in updates.where(
        F.col("epoch") == updates.agg(F.max("epoch")).first()[0]).collect()}
    assert all(last[d] == want[d] for d in last) and updates.select("epoch").distinct().count() == 3

    src2 = f"{scratch}/log"
    os.makedirs(src2)
    for f in split_table(f"{tables_dir}/run_log.parquet", f"{scratch}", 2, seed=3):
        os.rename(f, f"{src2}/{os.path.basename(f)}")
    log_schema = tables.run_log(spark, tables_dir).schema
    run_status.stream_run_status(spark, src2, log_schema, f"{scratch}/status", f"{scratch}/ck2", files_per_batch=1)
    streamed = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/status").collect())
    batch = Counter(tuple(r) for r in run_status.finish_status(
        run_status.day_status(tables.run_log(spark, tables_dir))).collect())
    assert streamed == batch


class Stopped(RuntimeError):
    """Stands for the loss of a job between two of its writes."""


def stop_before_publishing(monkeypatch):
    def stop(*_):
        raise Stopped

    monkeypatch.setattr(published, "_publish", stop)


# Made-up page bodies: two good ones, a cut one and one that isn't a list.
FETCHES = [(1, 1, 200, '[{"id": "a"}, {"id": "b"}]'), (2, 2, 200, '[{"id": "c"}]'),
           (3, 3, 200, '[{"id": "d"'), (4, 4, 200, '{"id": "e"}'), (5, 5, 500, None)]
FETCH_COLUMNS = "page int, fetch_id long, http_status int, body string"


def test_stopped_bronze_batch_is_whole_after_its_replay(spark, scratch, monkeypatch):
    landed, quarantine = f"{scratch}/landed", f"{scratch}/quarantine"
    first = spark.createDataFrame([(1, 0, 200, '[{"id": "old"}]'), (9, 0, 200, '[{"id": "z"}]')], FETCH_COLUMNS)
    batch = spark.createDataFrame(FETCHES, FETCH_COLUMNS)
    ids = lambda: sorted((r.page, r.id) for r in bronze_ingest.landed_records(spark, landed).collect())
    bronze_ingest.land_batch(spark, first, 0, landed, quarantine, 4)
    with monkeypatch.context() as m:
        stop_before_publishing(m)
        with pytest.raises(Stopped):
            bronze_ingest.land_batch(spark, batch, 1, landed, quarantine, 4)
    assert ids() == [(1, "old"), (9, "z")]
    for buckets in (4, 7):  # a replay, and another one with other settings
        bronze_ingest.land_batch(spark, batch, 1, landed, quarantine, buckets)
        assert ids() == [(1, "a"), (1, "b"), (2, "c"), (9, "z")]
        assert sorted(r.fetch_id for r in spark.read.parquet(quarantine).where("epoch = 1").collect()) == [3, 4]


def test_stopped_merges_leave_the_directory_as_it_was(spark, scratch, tables_dir, monkeypatch):
    base = current_directory(tables.listings(spark, tables_dir))
    changes = tables.listing_changes(spark, tables_dir)
    streamed, merged = f"{scratch}/streamed", f"{scratch}/merged"
    change_merge.initialise_target(base, streamed, 4)
    published.replace_table(base, merged, PARTITION_COLUMNS)
    rows = lambda: [Counter(tuple(r) for r in df.select(*API_FIELDS).collect()) for df in (
        change_merge.current_records(spark, streamed), published.read_published(spark, merged, SILVER_SCHEMA))]
    before = rows()
    assert before[0] == before[1]
    with monkeypatch.context() as m:
        stop_before_publishing(m)
        with pytest.raises(Stopped):
            change_merge.merge_batch(spark, changes, streamed, 4)
        with pytest.raises(Stopped):
            merge_into_table(spark, merged, changes)
    assert rows() == before
    for _ in range(2):
        change_merge.merge_batch(spark, changes, streamed, 4)
        merge_into_table(spark, merged, changes)
        after = rows()
        assert after[0] == after[1] != before[0]
