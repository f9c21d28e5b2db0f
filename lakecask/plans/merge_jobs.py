"""Merging the correction feed into the directory table, in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import apply_changes, winning_changes
from ..operators.versions import latest_pull, pick_greatest, version_order
from ..runtime import new_run_dir
from ..schema import API_FIELDS, PARTITION_COLUMNS, SILVER_SCHEMA
from ..sources import published, tables


def current_directory(listings: DataFrame) -> DataFrame:
    """One record per listing of the latest pull (greatest landed_at, then other columns)."""
    rows = latest_pull(listings).where(F.col("id").isNotNull())
    return pick_greatest(rows, ["id"], version_order()).select(*API_FIELDS)


def merge_into_table(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the directory table at ``path`` and write it back in place.

    The merged rows are written beside the old ones and published in one step, so a job
    that stops midway leaves the table as it was. Applying the same feed again gives the
    same table.
    """
    current = published.read_published(spark, path, SILVER_SCHEMA)
    published.replace_table(apply_changes(current, winning_changes(changes)), path, PARTITION_COLUMNS)
    return published.read_published(spark, path, SILVER_SCHEMA)


def merge_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current directory, merge the whole correction feed into it in place
    and return the merged table."""
    path = f"{new_run_dir(spark, 'merge')}/directory"
    base = current_directory(tables.listings(spark, tables_dir))
    published.replace_table(base, path, PARTITION_COLUMNS)
    merged = merge_into_table(spark, path, tables.listing_changes(spark, tables_dir))
    return merged.select(*API_FIELDS)


VERSION_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in version_order())
_CHANGE = ("name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country",
           "longitude", "latitude", "phone", "website_url", "state")
MERGE_LISTING_CHANGES_SQL = f"""
WITH b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS rn
    FROM listings WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM listings))
  WHERE rn = 1),
w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM listing_changes WHERE listing_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT coalesce(b.id, w.listing_id) AS id, w.op, b.id IS NOT NULL AS in_base,
             {", ".join(f"CASE WHEN w.op = 'upsert' THEN w.{c} ELSE b.{c} END AS {c}" for c in _CHANGE)},
             b.address_2, b.address_3, b.street
      FROM b FULL JOIN w ON b.id = w.listing_id)
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       longitude, latitude, phone, website_url, street, nullif(country, '') AS country, nullif(state, '') AS state
FROM j WHERE op = 'upsert' OR (op IS NULL AND in_base)
"""

STREAMING_CHANGE_MERGE_SQL = (
    "SELECT id, name, brewery_type, city, state_province, country, phone, website_url FROM ("
    + MERGE_LISTING_CHANGES_SQL + ")"
)

MAINTAINED_GOLD_SQL = f"""
SELECT brewery_type, country, state, count(*) AS aggregated FROM ({MERGE_LISTING_CHANGES_SQL}) GROUP BY ALL
"""
