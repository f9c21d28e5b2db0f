"""Upkeep of stored history: erase deleted listings and restate counts for late rows.

Both rewrite only the pulls that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.masking import mask_columns
from ..operators.merge import winning_changes
from ..operators.versions import latest_pull
from ..runtime import checkpoint, new_run_dir
from ..schema import API_FIELDS, PARTITION_COLUMNS, SILVER_SCHEMA
from ..sources import published, tables

GROUP = ("snapshot_date", "brewery_type", *PARTITION_COLUMNS)
GOLD_HISTORY_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), *[T.StructField(c, T.StringType()) for c in GROUP[1:]],
    T.StructField("aggregated", T.LongType())])


def _by_group(listings: DataFrame, *more) -> DataFrame:
    """Rows per pull, type and place; an empty country or state is null."""
    places = [F.nullif(F.col(c), F.lit("")).alias(c) for c in PARTITION_COLUMNS]
    return listings.groupBy("snapshot_date", "brewery_type", *places, *more).agg(F.count(F.lit(1)).alias("aggregated"))


def restate_gold(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Recount the gold history at ``path`` for pulls with late rows; returns what changed.

    A row is late when it landed on a later day than its pull. The log has a row for each
    landing day and group that got late rows, with the group's count before and after.
    """
    daily = checkpoint(_by_group(listings, F.to_date("landed_at").alias("restated_on")))
    so_far = F.sum("aggregated").over(Window.partitionBy(*GROUP).orderBy(F.col("restated_on").asc_nulls_first()))
    log = daily.withColumn("count_after", so_far).where(F.col("restated_on") > F.col("snapshot_date")).select(
        "restated_on", *GROUP, (F.col("count_after") - F.col("aggregated")).alias("count_before"), "count_after")
    touched = daily.where(F.col("restated_on") > F.col("snapshot_date")).select("snapshot_date").distinct()
    recounted = daily.join(touched, "snapshot_date", "left_semi").groupBy(*GROUP).agg(F.sum("aggregated").alias("aggregated"))
    published.replace_partitions(recounted, path, "snapshot_date")
    return log


def restate_gold_for_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every pull as it was on its own day, then restate the counts that late rows change."""
    listings = tables.listings(spark, tables_dir)
    path = f"{new_run_dir(spark, 'gold-restated')}/gold_history"
    on_time = listings.where(F.col("landed_at").isNull() | (F.to_date("landed_at") <= F.col("snapshot_date")))
    published.replace_partitions(_by_group(on_time), path, "snapshot_date")
    return restate_gold(spark, listings, path)


RESTATE_GOLD_FOR_LATE_ROWS_SQL = """
WITH d AS (SELECT CAST(landed_at AS DATE) AS restated_on, snapshot_date, brewery_type,
                  nullif(country, '') AS country, nullif(state, '') AS state, count(*) AS n
           FROM listings GROUP BY ALL)
SELECT restated_on, snapshot_date, brewery_type, country, state, CAST(total - n AS BIGINT) AS count_before,
       CAST(total AS BIGINT) AS count_after
FROM (SELECT *, sum(n) OVER (PARTITION BY snapshot_date, brewery_type, country, state
                             ORDER BY restated_on NULLS FIRST) AS total FROM d)
WHERE restated_on > snapshot_date
"""


def erase_listings(spark: SparkSession, erased: DataFrame, history_path: str, history_schema: T.StructType,
                   masked_path: str, gold_path: str) -> DataFrame:
    """Remove the ids of ``erased`` from the stored pulls and masked silver, and recount gold.

    Returns, per stored pull, its rows before and after and the number of erased ids that it
    held. Rows without an id stay. Only pulls that hold an erased id are written again.
    """
    before = published.read_published(spark, history_path, history_schema)
    gone = erased.select("id", F.lit(True).alias("_gone"))
    report = checkpoint(before.select("snapshot_date", "id").join(gone, "id", "left").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_distinct(F.when(F.col("_gone"), F.col("id"))).alias("erased_ids")))
    pulls = [r[0] for r in report.where("erased_ids > 0").select("snapshot_date").collect()]
    if pulls:
        emptied = [f"snapshot_date={d}" for d in pulls]
        touched = before.where(F.col("snapshot_date").isin(pulls)).join(gone, "id", "left_anti").select(before.columns)
        published.replace_partitions(touched, history_path, "snapshot_date", emptied)
        after = published.read_published(spark, history_path, history_schema)
        published.replace_partitions(_by_group(after.where(F.col("snapshot_date").isin(pulls))), gold_path,
                                     "snapshot_date", emptied)
    masked = published.read_published(spark, masked_path, SILVER_SCHEMA)
    published.replace_table(masked.join(gone, "id", "left_anti"), masked_path, PARTITION_COLUMNS)

    left = published.read_published(spark, history_path, history_schema).groupBy(
        F.col("snapshot_date").alias("_pull")).agg(F.count(F.lit(1)).alias("rows_after"))
    return report.join(left, F.col("snapshot_date").eqNullSafe(F.col("_pull")), "left").select(
        "snapshot_date", "rows_before", F.coalesce("rows_after", F.lit(0).cast("long")).alias("rows_after"), "erased_ids")


def erase_deleted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pulls, then erase every listing whose last correction is a deletion."""
    listings = tables.listings(spark, tables_dir)
    run = new_run_dir(spark, "erase")
    published.replace_partitions(listings, f"{run}/history", "snapshot_date")
    published.replace_table(mask_columns(latest_pull(listings).select(*API_FIELDS), ("name", "phone")),
                            f"{run}/silver_anom", PARTITION_COLUMNS)
    published.replace_partitions(_by_group(listings), f"{run}/gold", "snapshot_date")
    deleted = winning_changes(tables.listing_changes(spark, tables_dir)).where("op = 'delete'")
    return erase_listings(spark, deleted.select(F.col("listing_id").alias("id")), f"{run}/history", listings.schema,
                          f"{run}/silver_anom", f"{run}/gold")


ERASE_DELETED_LISTINGS_SQL = """
WITH w AS (SELECT listing_id FROM (
             SELECT listing_id, op, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn
             FROM listing_changes WHERE listing_id IS NOT NULL) WHERE rn = 1 AND op = 'delete')
SELECT snapshot_date, count(*) AS rows_before, count(*) - count(listing_id) AS rows_after,
       count(DISTINCT listing_id) AS erased_ids
FROM listings LEFT JOIN w ON id = listing_id GROUP BY snapshot_date
"""
