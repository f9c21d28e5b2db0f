"""Jobs that normalise and check places, types, phones, web hosts and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_lower
from ..operators import places
from ..operators.versions import latest_pull, pick_greatest, version_order
from ..sources import tables

_V_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in version_order())
# Rows of the latest pull and one version per id of it, in SQL.
LATEST_SQL = "SELECT * FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)"
LATEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_V_ORDER}) AS rn
  FROM ({LATEST_SQL}) WHERE id IS NOT NULL) WHERE rn = 1
"""
# Coordinates parsed and classified as in validate_coordinates, in SQL.
_DEC = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"
CLASSIFIED_SQL = f"""
WITH a AS (SELECT country AS g_country, state AS g_state, min(lat_min) AS lat_min, min(lat_max) AS lat_max,
                  min(lon_min) AS lon_min, min(lon_max) AS lon_max FROM geo_areas GROUP BY ALL),
r AS (SELECT l.*, a.*,
             CASE WHEN regexp_matches(trim(latitude), {_DEC}) THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_matches(trim(longitude), {_DEC}) THEN CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM ({LATEST_SQL}) l LEFT JOIN a ON l.country = a.g_country AND l.state_province = a.g_state)
SELECT *, CASE
    WHEN latitude IS NULL OR trim(latitude) = '' OR longitude IS NULL OR trim(longitude) = '' THEN 'missing'
    WHEN lat IS NULL OR lon IS NULL THEN 'unparseable'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'out_of_range'
    WHEN lat = 0 AND lon = 0 THEN 'zero'
    WHEN g_country IS NULL THEN 'unknown_place'
    WHEN lat < lat_min OR lat > lat_max OR lon < lon_min OR lon > lon_max THEN 'outside_state'
    ELSE 'ok' END AS status
FROM r
"""


def _latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_pull(tables.listings(spark, tables_dir)).where(F.col("id").isNotNull())
    return pick_greatest(rows, ["id"], version_order())


def normalize_brewery_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw brewery type spelling, its normalised form and how often it occurs."""
    return places.brewery_type_spellings(tables.listings(spark, tables_dir))


def normalize_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw phone spelling reduced to its digits, with its row count."""
    return places.phone_spellings(tables.listings(spark, tables_dir))


NORMALIZE_PHONE_NUMBERS_SQL = """
SELECT phone AS raw, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits, count(*) AS rows
FROM listings GROUP BY phone
"""


def website_host_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw web address with its comparable host name and row count."""
    return places.website_spellings(tables.listings(spark, tables_dir))


WEBSITE_HOST_EXTRACT_SQL = """
SELECT website_url AS raw,
       CASE WHEN strpos(trim(website_url), '://') > 0 THEN
         nullif(regexp_replace(lower(regexp_extract(trim(website_url), '^.*?://([^/?#:]*)', 1)), '^www\\.', ''), '')
       END AS host,
       count(*) AS rows
FROM listings GROUP BY website_url
"""


def normalize_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw (country, state_province, state) spelling resolved to a state code."""
    return places.resolve_places(tables.listings(spark, tables_dir), tables.geo_areas(spark, tables_dir))


NORMALIZE_PLACE_NAMES_SQL = """
WITH k AS (
  SELECT lower(trim(country)) AS ck, lower(trim(state)) AS sk, min(state_code) AS state_code FROM (
    SELECT country, state, state_code FROM geo_areas
    UNION ALL SELECT country, split_part(state_code, '-', 2), state_code FROM geo_areas) GROUP BY ALL),
t AS (SELECT country, state_province, state, count(*) AS rows FROM listings GROUP BY ALL)
SELECT t.country, t.state_province, t.state, coalesce(a.state_code, b.state_code) AS state_code, t.rows
FROM t LEFT JOIN k a ON a.ck = lower(trim(t.country)) AND a.sk = lower(trim(t.state))
       LEFT JOIN k b ON b.ck = lower(trim(t.country)) AND b.sk = lower(trim(t.state_province))
"""


def validate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the latest pull with parsed coordinates and a usability status."""
    rows = latest_pull(tables.listings(spark, tables_dir))
    c = places.classify_coordinates(rows, tables.geo_areas(spark, tables_dir))
    return c.select("id", "latitude", "longitude", "lat", "lon", "status")


VALIDATE_COORDINATES_SQL = f"SELECT id, latitude, longitude, lat, lon, status FROM ({CLASSIFIED_SQL})"


def publish_quarantine(spark: SparkSession, spec, classified: DataFrame, pull_date) -> DataFrame:
    """Send good rows on to silver and quarantined rows, with their reason and pull date,
    to the quarantine table (partitioned by pull date); returns rows per reason.

    ``classified`` is a pull's rows with ``reason`` from ``quarantine_reasons``.
    """
    from ..runtime import checkpoint
    from ..sources.parquet import replace_partitions
    from . import layers

    c = checkpoint(classified)
    layers.build_silver(spark, spec, bronze=c.where(F.col("reason").isNull()))
    bad = c.where(F.col("reason").isNotNull()).withColumn("snapshot_date", F.lit(pull_date).cast("date"))
    replace_partitions(bad, spec.quarantine_path, ["snapshot_date"])
    return c.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the latest pull with the first rule it breaks (null when fit for silver).

    Good rows are published to a silver table and quarantined rows to a quarantine
    table with their reason and pull date.
    """
    from ..operators.versions import latest_pull_date, rows_of_pull
    from ..runtime import checkpoint, new_run_dir
    from .spec import LayerSpec

    listings = tables.listings(spark, tables_dir)
    pull = latest_pull_date(listings)
    classified = checkpoint(places.quarantine_reasons(rows_of_pull(listings, pull)))
    root = new_run_dir(spark, "quarantine")
    spec = LayerSpec(dataset=f"quarantine_{root.rsplit('-', 1)[-1]}", root=root)
    publish_quarantine(spark, spec, classified, pull)
    return classified.select("id", "name", "latitude", "longitude", "reason")


def state_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw place triples whose state and state_province disagree beyond case and spacing."""
    return places.state_mismatches(tables.listings(spark, tables_dir))


STATE_MISMATCH_REPORT_SQL = """
SELECT country, state_province, state, count(*) AS rows, count(DISTINCT id) AS listings
FROM listings
WHERE lower(trim(state)) <> lower(trim(state_province)) OR ((state IS NULL) <> (state_province IS NULL))
GROUP BY ALL
"""


def count_rollup_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings of the latest pull per state, per country and overall."""
    return places.distinct_listing_rollup(latest_pull(tables.listings(spark, tables_dir)))


COUNT_ROLLUP_BY_PLACE_SQL = f"""
SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, state, count(DISTINCT id) AS listings
FROM ({LATEST_SQL}) WHERE id IS NOT NULL GROUP BY ROLLUP (country, state)
"""


def type_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each normalised type among the listings of each place in the latest pull."""
    return places.type_shares(_latest_versions(spark, tables_dir))


TYPE_SHARE_BY_STATE_SQL = f"""
WITH c AS (SELECT country, state_province, lower(trim(brewery_type)) AS type, count(*) AS listings
           FROM ({LATEST_VERSIONS_SQL}) GROUP BY ALL)
SELECT *, listings / sum(listings) OVER (PARTITION BY country, state_province) AS share FROM c
"""


def top_states_by_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five places with most listings in each country, latest pull."""
    return places.top_places(latest_pull(tables.listings(spark, tables_dir)), 5)


TOP_STATES_BY_LISTINGS_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, state_province, listings FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY listings DESC, state_province) AS rank
  FROM (SELECT country, state_province, count(DISTINCT id) AS listings
        FROM ({LATEST_SQL}) WHERE id IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL
        GROUP BY ALL)) WHERE rank <= 5
"""


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per one-degree cell, over usable coordinates of the latest pull."""
    rows = latest_pull(tables.listings(spark, tables_dir))
    return places.grid_density(places.classify_coordinates(rows, tables.geo_areas(spark, tables_dir)))


GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(DISTINCT id) AS listings
FROM ({CLASSIFIED_SQL}) WHERE id IS NOT NULL AND status IN ('ok', 'outside_state') GROUP BY ALL
"""

K_ANONYMITY = 5


def quasi_identifier_k_anonymity(spark: SparkSession, tables_dir: str, k: int = K_ANONYMITY) -> DataFrame:
    """(city, postal_code, type) values that single out fewer than ``k`` listings."""
    v = _latest_versions(spark, tables_dir)
    counts = v.groupBy("city", "postal_code", trim_lower("brewery_type").alias("type")).agg(
        F.count(F.lit(1)).alias("listings"))
    return counts.where(F.col("listings") < k)


QUASI_IDENTIFIER_K_ANONYMITY_SQL = f"""
SELECT city, postal_code, lower(trim(brewery_type)) AS type, count(*) AS listings
FROM ({LATEST_VERSIONS_SQL}) GROUP BY ALL HAVING count(*) < {K_ANONYMITY}
"""


NORMALIZE_BREWERY_TYPE_SQL = """
SELECT brewery_type AS raw,
       nullif(lower(regexp_replace(brewery_type, '^\\s+|\\s+$', '', 'g')), '') AS normalized,
       count(*) AS rows
FROM listings GROUP BY brewery_type
"""

_ALL = ", ".join(c for c in ("id", "snapshot_date", "landed_at", "name", "brewery_type", "address_1",
                             "address_2", "address_3", "city", "state_province", "postal_code",
                             "country", "longitude", "latitude", "phone", "website_url", "state",
                             "street"))
QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY {_ALL}) AS copy_no FROM ({LATEST_SQL})),
c AS (SELECT r.*,
        CASE WHEN regexp_matches(trim(latitude), {_DEC}) THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(trim(longitude), {_DEC}) THEN CAST(trim(longitude) AS DOUBLE) END AS lon
      FROM r)
SELECT id, name, latitude, longitude, CASE
    WHEN id IS NULL OR regexp_matches(id, '^\\s*$') THEN 'null_id'
    WHEN copy_no > 1 THEN 'repeated_row'
    WHEN name IS NULL OR regexp_matches(name, '^\\s*$') THEN 'missing_name'
    WHEN latitude IS NULL OR trim(latitude) = '' OR longitude IS NULL OR trim(longitude) = '' THEN NULL
    WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates'
    WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates'
    WHEN lat = 0 AND lon = 0 THEN 'bad_coordinates'
    END AS reason
FROM c
"""
