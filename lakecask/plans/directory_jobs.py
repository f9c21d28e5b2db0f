"""Jobs around the current directory: neighbours, open release, corrections and new fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_pages import explode_bodies
from ..functions.text import normalize_type
from ..operators import corrections, pages, places
from ..operators.nearest import nearest_others
from ..operators.release import release_groups
from ..operators.versions import latest_pull, latest_pull_date, pick_greatest, pull_calendar, version_order, versions_per_pull
from ..runtime import checkpoint, new_run_dir
from ..schema import API_FIELDS, CHANGE_FIELDS, SILVER_SCHEMA
from ..sources import catalog, parquet, published, tables

#: Fewest listings that a released combination covers.
K_RELEASED = 5
PLACE_LEVELS = (("country", "state_province", "city", "type"), ("country", "state_province", "type"), ("country", "type"))
#: Fields that the API sends now and didn't send at first.
NEW_FIELDS = T.StructType().add("updated_at", "string").add("tags", T.ArrayType(T.StringType()))


def _latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_pull(tables.listings(spark, tables_dir)).where(F.col("id").isNotNull())
    return pick_greatest(rows, ["id"], version_order())


def nearest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listing of the latest pull with usable coordinates, the nearest other one."""
    located = places.classify_coordinates(_latest_versions(spark, tables_dir), tables.geo_areas(spark, tables_dir))
    return nearest_others(located.where(F.col("status").isin("ok", "outside_state")).select("id", "lat", "lon"))


def release_anonymous_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of the latest pull per place and type, as fine as groups of five allow."""
    listings = _latest_versions(spark, tables_dir).withColumn("type", normalize_type("brewery_type"))
    return release_groups(listings, PLACE_LEVELS, K_RELEASED).where(F.col("level").isNotNull())


RELEASE_ANONYMOUS_DIRECTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (id) * FROM listings
           WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM listings)
           ORDER BY id, landed_at DESC NULLS LAST, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST,
                    address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST),
l AS (SELECT id, country, state_province, city, nullif(lower(trim(brewery_type)), '') AS type FROM v),
a AS (SELECT *, count(*) OVER (PARTITION BY country, state_province, city, type) AS n FROM l),
b AS (SELECT *, count(*) OVER (PARTITION BY country, state_province, type) AS m FROM a WHERE n < 5),
c AS (SELECT *, count(*) OVER (PARTITION BY country, type) AS o FROM b WHERE m < 5)
SELECT 1 AS level, country, state_province, city, type, count(*) AS listings FROM a WHERE n >= 5 GROUP BY ALL
UNION ALL SELECT 2, country, state_province, NULL, type, count(*) FROM b WHERE m >= 5 GROUP BY ALL
UNION ALL SELECT 3, country, NULL, NULL, type, count(*) FROM c WHERE o >= 5 GROUP BY ALL
"""


def retire_adopted_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each correction with the first later pull that shows it; the open ones are written as the remaining feed."""
    listings, changes = tables.listings(spark, tables_dir), tables.listing_changes(spark, tables_dir)
    pulls = [r["snapshot_date"] for r in pull_calendar(listings).collect()]
    judged = checkpoint(corrections.adopted_corrections(changes, versions_per_pull(listings), pulls))
    published.replace_table(judged.where("outcome = 'open'").select(changes.columns), f"{new_run_dir(spark, 'corrections')}/feed", [])
    return judged.select("change_id", "listing_id", "op", "adopted_on", "outcome")


RETIRE_ADOPTED_CORRECTIONS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM listing_changes WHERE listing_id IS NOT NULL),
v AS (SELECT DISTINCT ON (id, snapshot_date) * FROM listings WHERE id IS NOT NULL
      ORDER BY id, snapshot_date, landed_at DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in (
          'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code', 'country',
          'longitude', 'latitude', 'phone', 'website_url', 'state', 'street'))}),
p AS (SELECT DISTINCT snapshot_date FROM listings),
a AS (SELECT change_id, min(p.snapshot_date) AS adopted_on
      FROM c JOIN p ON p.snapshot_date > CAST(changed_at AS DATE) LEFT JOIN v ON v.id = c.listing_id AND v.snapshot_date = p.snapshot_date
      WHERE CASE WHEN op = 'delete' THEN v.id IS NULL
                 ELSE v.id IS NOT NULL AND {' AND '.join(f'v.{f} IS NOT DISTINCT FROM c.{f}' for f in CHANGE_FIELDS)} END
      GROUP BY change_id)
SELECT change_id, listing_id, op, adopted_on,
       CASE WHEN adopted_on IS NOT NULL THEN 'adopted'
            WHEN (changed_at, change_id) < max((changed_at, change_id)) OVER (PARTITION BY listing_id) THEN 'superseded'
            ELSE 'open' END AS outcome
FROM c LEFT JOIN a USING (change_id)
"""


def reconcile_landed_with_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the latest pull that are missing, or differ, in the landed rows or in the API's own pages."""
    elements = pages.counted_elements(tables.listing_pages(spark, tables_dir), with_record=False).where(F.col("id").isNotNull())
    api = pick_greatest(elements, ["id"], ["page", "position"], [c for c in API_FIELDS if c != "id"])
    return corrections.differing_records(_latest_versions(spark, tables_dir), api, [c for c in API_FIELDS if c != "id"],
                                         ("latitude", "longitude"))


def append_with_new_fields(spark: SparkSession, table: str, path: str, fetch_log: DataFrame, fields: T.StructType = NEW_FIELDS) -> None:
    """Add a pull's page records to a stored history, whose declared schema first gets ``fields``.

    The files of earlier pulls stay as they are and read as null in the new columns.
    """
    catalog.add_columns(spark, table, fields)
    elements = explode_bodies(pages.counted_fetches(fetch_log), keep=("page", "pull_date")).where(F.col("position").isNotNull())
    found = F.from_json("record", fields)
    rows = elements.select(F.col("pull_date").alias("snapshot_date"), *API_FIELDS, *[found[f.name].alias(f.name) for f in fields])
    parquet.replace_partitions(rows, path, ["snapshot_date"])
    catalog.sync_partitions(spark, table)


def evolve_history_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all earlier pulls, then append the latest one with the fields that the API newly sends."""
    listings, run = tables.listings(spark, tables_dir), new_run_dir(spark, "history")
    table, path = f"layer_bronze.history_{run.rsplit('-', 1)[-1]}", f"{run}/history"
    schema = T.StructType([*SILVER_SCHEMA, listings.schema["snapshot_date"]])
    earlier = listings.where(F.col("snapshot_date") < F.lit(latest_pull_date(listings)))
    parquet.replace_partitions(earlier.select(schema.fieldNames()), path, ["snapshot_date"])
    catalog.register_table(spark, table, schema, path, ["snapshot_date"])
    append_with_new_fields(spark, table, path, tables.listing_pages(spark, tables_dir))
    return spark.table(table).select("snapshot_date", "id", "name", "brewery_type", "city", "country", "state", "updated_at", "tags")
