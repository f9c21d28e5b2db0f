"""Checks, counts and profiles over all landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import hash_value as hash_expr, is_blank
from ..operators import aggregate, masking, quality
from ..operators.versions import latest_pull
from ..schema import LANDED_COLUMNS
from ..sources import tables

# The sixteen API columns in the order the profiles report them.
PROFILE_COLUMNS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)
MASKED_REPORT_COLUMNS = ("name", "phone", "address_1", "street")


def mask_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with name, phone, address_1 and street pseudonymised in place."""
    df = tables.listings(spark, tables_dir).select(
        "id", "snapshot_date", "name", "phone", "address_1", "street", "city")
    return masking.mask_columns(df, MASKED_REPORT_COLUMNS)


MASK_COLUMNS_SQL = """
SELECT id, snapshot_date,
       sha256(nullif(name, '')) AS name, sha256(nullif(phone, '')) AS phone,
       sha256(nullif(address_1, '')) AS address_1, sha256(nullif(street, '')) AS street, city
FROM listings
"""


def hash_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every distinct phone value (null included once)."""
    phones = tables.listings(spark, tables_dir).select(F.col("phone").alias("value")).distinct()
    return phones.select("value", hash_expr("value").alias("digest"))


HASH_VALUE_SQL = """
SELECT value, sha256(nullif(value, '')) AS digest
FROM (SELECT DISTINCT phone AS value FROM listings)
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, snapshot_date) keys held by more than one landed row, with their count."""
    return quality.duplicate_keys(tables.listings(spark, tables_dir), ["id", "snapshot_date"])


DUPLICATE_KEYS_SQL = """
SELECT id, snapshot_date, count(*) AS count
FROM listings GROUP BY id, snapshot_date HAVING count(*) > 1
"""


def null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull: rows, rows with a null id, and whether there were none."""
    return quality.null_keys(tables.listings(spark, tables_dir), ["id"], by=["snapshot_date"])


NULL_KEYS_SQL = """
SELECT snapshot_date, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_keys,
       count(*) FILTER (WHERE id IS NULL) = 0 AS passed
FROM listings GROUP BY snapshot_date
"""

LANDED_TABLES = ("listings", "listing_pages", "listing_changes", "run_log", "run_state")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each landed table, rejecting empty ones."""
    parts = [
        quality.row_count(tables.read_named(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "rows", "passed")
        for name in LANDED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) > 0 AS passed FROM {t}"
    for t in LANDED_TABLES
)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-key, null-key and row-count checks for every pull, in one scan."""
    return quality.quality_report(tables.listings(spark, tables_dir).select("snapshot_date", "id"),
                                  ["id"], by=["snapshot_date"])


QUALITY_REPORT_SQL = """
WITH k AS (
  SELECT snapshot_date, id, count(*) AS n FROM listings GROUP BY snapshot_date, id
), s AS (
  SELECT snapshot_date,
         CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS d,
         CAST(coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS BIGINT) AS nk,
         CAST(sum(n) AS BIGINT) AS r
  FROM k GROUP BY snapshot_date
), c AS (
  SELECT snapshot_date, 'duplicate_keys' AS "check", 1 AS "order", d AS observed, d = 0 AS passed,
         d > 0 AS first_failure FROM s
  UNION ALL
  SELECT snapshot_date, 'null_keys', 2, nk, nk = 0, d = 0 AND nk > 0 FROM s
  UNION ALL
  SELECT snapshot_date, 'row_count', 3, r, r > 0, d = 0 AND nk = 0 AND r = 0 FROM s
)
SELECT * FROM c
"""


def count_by_type_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per brewery type, country and state over every pull; null groups kept."""
    return aggregate.count_by(tables.listings(spark, tables_dir))


COUNT_BY_TYPE_PLACE_SQL = """
SELECT brewery_type, country, state, count(*) AS aggregated
FROM listings GROUP BY brewery_type, country, state
"""


def late_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull: rows, rows landed on a later day than the pull, and the greatest delay in days."""
    df = tables.listings(spark, tables_dir)
    days = F.datediff(F.to_date("landed_at"), F.col("snapshot_date"))
    return df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(days > 0).alias("late_rows"),
        F.greatest(F.max(days), F.lit(0)).alias("max_days_late"),
    )


LATE_LANDING_REPORT_SQL = """
SELECT snapshot_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) > snapshot_date) AS late_rows,
       CAST(greatest(max(date_diff('day', snapshot_date, CAST(landed_at AS DATE))), 0) AS INTEGER) AS max_days_late
FROM listings GROUP BY snapshot_date
"""


def dedupe_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row once, with the number of identical copies landed."""
    df = tables.listings(spark, tables_dir)
    return df.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_LANDED_ROWS_SQL = (
    "SELECT " + ", ".join(LANDED_COLUMNS) + ", count(*) AS copies FROM listings GROUP BY ALL"
)


def repeated_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull: rows, distinct rows, repeats and ids having a repeated row."""
    copies = tables.listings(spark, tables_dir).groupBy(*LANDED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy("snapshot_date", "id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("copies") > 1).alias("repeated"))
    return per_id.groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeats"),
        F.count_if(F.col("repeated") & F.col("id").isNotNull()).alias("repeated_ids"),
    )


REPEATED_ROWS_REPORT_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY """ + ", ".join(LANDED_COLUMNS) + """) AS copies,
                  row_number() OVER (PARTITION BY """ + ", ".join(LANDED_COLUMNS) + """) AS rn
           FROM listings)
SELECT snapshot_date, count(*) AS rows, count(*) FILTER (WHERE rn = 1) AS distinct_rows,
       count(*) - count(*) FILTER (WHERE rn = 1) AS repeats,
       count(DISTINCT id) FILTER (WHERE copies > 1) AS repeated_ids
FROM c GROUP BY snapshot_date
"""


def field_completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull and API column: rows, nulls, blanks and filled values."""
    df = tables.listings(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILE_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.count_if(is_blank(c)).alias(f"b_{c}")]
    wide = df.groupBy("snapshot_date").agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                 F.col(f"b_{c}").alias("blanks"))
        for c in PROFILE_COLUMNS
    ])
    return (wide.select("snapshot_date", "rows", F.inline(per_column))
            .withColumn("filled", F.col("rows") - F.col("nulls") - F.col("blanks"))
            .select("snapshot_date", "column_name", "rows", "nulls", "blanks", "filled"))


FIELD_COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT snapshot_date, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '^\\s*$')) AS blanks,
       count(*) - count(*) FILTER (WHERE {c} IS NULL)
         - count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '^\\s*$')) AS filled
FROM listings GROUP BY snapshot_date"""
    for c in PROFILE_COLUMNS
)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API column of the latest pull: distinct values, nulls and value lengths.

    The columns are unpivoted to (column_name, value) and counted per value first,
    so repeated values collapse map-side and no column needs its own distinct job.
    """
    df = latest_pull(tables.listings(spark, tables_dir))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in PROFILE_COLUMNS
    ])))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    length = F.char_length("value")
    return per_value.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM listings WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)"""
    for c in PROFILE_COLUMNS
)
