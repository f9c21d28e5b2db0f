"""Counts from folded stream state read their input in as many tasks as it has files."""

from __future__ import annotations

from lakecask.streaming.jobs import compact_stream_state


def test_arriving_rows_keep_the_tasks_of_the_table(spark, scratch, monkeypatch):
    from lakecask.streaming import jobs

    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, label: f"{scratch}/run")
    rows = spark.range(4000).selectExpr(
        "cast(id as string) AS id", "date'2026-01-01' AS snapshot_date", "timestamp'2026-01-02 00:00:00' AS landed_at")
    rows.repartition(12).write.parquet(f"{scratch}/listings.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = compact_stream_state(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r)[1:] for r in got] == [(4000, 4000, 4000, 1)]
    assert len(spark.read.parquet(f"{scratch}/run/arrived").inputFiles()) >= 4 * 12
