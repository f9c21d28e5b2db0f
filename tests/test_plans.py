"""Physical plans: filters reach the scan, only needed columns are read, one scan per check."""

from __future__ import annotations

import re

from lakecask.plans import place_jobs, quality_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_gold_count_reads_three_columns(spark, sf001):
    plan = plan_of(quality_jobs.count_by_type_place(spark, sf001))
    assert read_schemas(plan) == ["brewery_type:string,country:string,state:string"]
    assert "partial_count" in plan


def test_latest_pull_filter_is_pushed_into_the_scan(spark, sf001):
    plan = plan_of(place_jobs.count_rollup_by_place(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(snapshot_date\), EqualTo\(snapshot_date,\d{4}-\d{2}-\d{2}\)", plan)
    assert read_schemas(plan) == ["id:string,snapshot_date:date,country:string,state:string"]


def test_quality_report_scans_once(spark, sf001):
    plan = plan_of(quality_jobs.quality_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert read_schemas(plan) == ["id:string,snapshot_date:date"]


def test_area_lookup_is_broadcast(spark, sf001):
    plan = plan_of(place_jobs.validate_coordinates(spark, sf001))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
