"""Streaming jobs over the directory tables, each run until its input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import new_run_dir
from ..sources import tables
from . import bronze_ingest, change_merge, gold_upkeep, overdue, pull_counts, run_status


def _source(tables_dir: str, name: str) -> str:
    # A file stream reads a folder or a glob; a one-element glob streams one table file.
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _buckets(spark: SparkSession) -> int:
    """Sink buckets follow the cluster's shuffle parallelism, so one micro-batch rewrites
    a share of the sink that shrinks as the cluster (and the table) grows."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _schema(spark: SparkSession, tables_dir: str, name: str):
    return tables.read_named(spark, tables_dir, name).schema


def incremental_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the page fetch log as a stream, each counted page exactly once."""
    run = new_run_dir(spark, "bronze-stream")
    bronze_ingest.stream_pages(
        spark, _source(tables_dir, "listing_pages"), _schema(spark, tables_dir, "listing_pages"),
        f"{run}/landed", f"{run}/quarantine", f"{run}/_checkpoint", buckets=_buckets(spark))
    return bronze_ingest.landed_records(spark, f"{run}/landed")


def streaming_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the correction feed continuously into the current directory."""
    from ..plans.merge_jobs import current_directory

    run = new_run_dir(spark, "change-stream")
    target = f"{run}/directory"
    buckets = _buckets(spark)
    change_merge.initialise_target(current_directory(tables.listings(spark, tables_dir)), target, buckets)
    change_merge.stream_changes(
        spark, _source(tables_dir, "listing_changes"), _schema(spark, tables_dir, "listing_changes"),
        target, f"{run}/_checkpoint", buckets=buckets)
    return change_merge.current_records(spark, target).select(
        "id", "name", "brewery_type", "city", "state_province", "country", "phone", "website_url")


def run_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each dataset's run got on each day, from the run log as a stream."""
    run = new_run_dir(spark, "run-status")
    run_status.stream_run_status(
        spark, _source(tables_dir, "run_log"), _schema(spark, tables_dir, "run_log"),
        f"{run}/status", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/status")


def streaming_pull_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, listings and late rows per pull from the landed records as a stream."""
    run = new_run_dir(spark, "pull-counts")
    pull_counts.stream_pull_counts(
        spark, _source(tables_dir, "listings"), _schema(spark, tables_dir, "listings"),
        f"{run}/state", f"{run}/_checkpoint", updates_path=f"{run}/updates")
    return pull_counts.pull_counts(spark, f"{run}/state")


def compact_stream_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per pull from state that was folded midway, after which the stream went on, and at the end."""
    run = new_run_dir(spark, "folded-counts")
    listings = tables.listings(spark, tables_dir)
    part = F.pmod(F.xxhash64(*listings.columns), F.lit(4))
    for arrival in range(4):  # rows of every pull arrive before and after the first folding
        listings.where(part == arrival).write.mode("append").parquet(f"{run}/arrived")
        pull_counts.stream_pull_counts(spark, f"{run}/arrived", listings.schema, f"{run}/state", f"{run}/_checkpoint")
        if arrival % 2:
            pull_counts.fold_state(spark, f"{run}/state")
    files = pull_counts.state_files(spark, f"{run}/state").withColumnRenamed("snapshot_date", "_pull")
    counts = pull_counts.pull_counts(spark, f"{run}/state")
    return counts.join(files, F.col("snapshot_date").eqNullSafe(F.col("_pull"))).drop("_pull")


def overdue_stage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful stage runs that the next stage didn't follow within half an hour.

    The run log arrives in three parts, in order of time, and the stream stops after each.
    """
    run, log = new_run_dir(spark, "overdue"), tables.run_log(spark, tables_dir)
    day = F.datediff(F.to_date("started_at"), F.lit("1970-01-01"))
    first, last = log.agg(F.min(day), F.max(day)).first()
    if first is None:
        return overdue.alerts(spark, f"{run}/alerts")
    for part in range(3):
        arrived = F.floor((day - first) * 3 / (last - first + 1)) == part
        log.where(arrived).write.mode("append").parquet(f"{run}/arrived")
        overdue.stream_alerts(spark, f"{run}/arrived", log.schema, f"{run}/alerts", f"{run}/_checkpoint")
    return overdue.alerts(spark, f"{run}/alerts")


def maintain_gold_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts of the latest pull, kept in step with the correction feed as it arrives."""
    from ..plans.merge_jobs import current_directory

    run, buckets = new_run_dir(spark, "gold-stream"), _buckets(spark)
    gold_upkeep.initialise(current_directory(tables.listings(spark, tables_dir)), run, buckets)
    gold_upkeep.stream_gold(spark, _source(tables_dir, "listing_changes"), _schema(spark, tables_dir, "listing_changes"),
                            run, f"{run}/_checkpoint", buckets)
    return gold_upkeep.gold_counts(spark, run)


OVERDUE_STAGE_ALERTS_SQL = """
WITH r AS (SELECT run_id, dataset, stage, started_at, started_at + INTERVAL 30 MINUTE AS deadline,
                  CASE stage WHEN 'bronze' THEN 'silver' WHEN 'silver' THEN 'silver_anom'
                             WHEN 'silver_anom' THEN 'dataquality' WHEN 'dataquality' THEN 'gold' END AS overdue_stage
           FROM run_log WHERE status = 'succeeded')
SELECT r.run_id, r.dataset, r.stage, overdue_stage, deadline,
       arg_max(n.status, (n.started_at, n.run_id)) FILTER (WHERE n.run_id IS NOT NULL) AS last_status
FROM r LEFT JOIN run_log n ON n.dataset = r.dataset AND n.stage = overdue_stage AND n.started_at BETWEEN r.started_at AND deadline
WHERE overdue_stage IS NOT NULL AND deadline < (SELECT max(started_at) FROM run_log)
GROUP BY ALL HAVING count(*) FILTER (WHERE n.status = 'succeeded') = 0
"""

RUN_DAY_STATUS_SQL = """
SELECT dataset, CAST(started_at AS DATE) AS day,
       CAST(count(DISTINCT stage) FILTER (WHERE status = 'succeeded') AS INTEGER) AS stages_done,
       ['bronze', 'silver', 'silver_anom', 'dataquality', 'gold'][
         max(list_position(['bronze', 'silver', 'silver_anom', 'dataquality', 'gold'], stage))
           FILTER (WHERE status = 'succeeded')] AS last_stage,
       coalesce(bool_or(stage = 'gold' AND status = 'succeeded'), false) AS complete,
       count(*) FILTER (WHERE status = 'failed') AS failed_attempts
FROM run_log GROUP BY ALL
"""

STREAMING_PULL_COUNTS_SQL = """
SELECT snapshot_date, count(*) AS rows, count(DISTINCT id) AS listings,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) > snapshot_date) AS late_rows
FROM listings GROUP BY snapshot_date
"""
COMPACT_STREAM_STATE_SQL = f"SELECT *, CAST(1 AS INTEGER) AS state_files FROM ({STREAMING_PULL_COUNTS_SQL})"
