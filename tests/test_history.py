"""The slowly-changing history maintained pull by pull, and quarantine publishing."""

from __future__ import annotations
from lakecask.plans import place_jobs
from lakecask.plans.spec import LayerSpec
from lakecask.runtime import new_run_dir
from lakecask.sources import tables


def test_quarantine_publish_splits_rows(spark, sf001):
    from lakecask.operators.places import quarantine_reasons
    from lakecask.operators.versions import latest_pull_date, rows_of_pull

    listings = tables.listings(spark, sf001)
    pull = latest_pull_date(listings)
    classified = quarantine_reasons(rows_of_pull(listings, pull))
    root = new_run_dir(spark, "quarantine-test")
    spec = LayerSpec(dataset=f"q_{root.rsplit('-', 1)[-1]}", root=root)
    counts = {r.reason: r.rows for r in place_jobs.publish_quarantine(spark, spec, classified, pull).collect()}
    total = rows_of_pull(listings, pull).count()
    assert sum(counts.values()) == total
    assert spark.table(spec.silver_table).count() == counts.get(None, 0)
    q = spark.read.parquet(spec.quarantine_path)
    assert q.count() == total - counts.get(None, 0)
    assert {r.snapshot_date for r in q.select("snapshot_date").distinct().collect()} == {pull}
