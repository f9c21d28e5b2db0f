"""Jobs over the API fetch log of the latest pull and the records in its bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pages as ops
from ..operators.conform import conform
from ..schema import API_FIELDS, SILVER_SCHEMA
from ..runtime import new_run_dir
from ..sources import tables
from . import layers
from .ledger import stamp
from .spec import LayerSpec


def page_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pull date and HTTP status: fetches, pages, time taken and empty bodies."""
    return ops.fetch_summary(tables.listing_pages(spark, tables_dir))


PAGE_FETCH_SUMMARY_SQL = """
SELECT pull_date, http_status, count(*) AS fetches, count(DISTINCT page) AS pages,
       CAST(sum(elapsed_ms) AS BIGINT) AS total_ms, max(elapsed_ms) AS max_ms,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_bodies
FROM listing_pages GROUP BY pull_date, http_status
"""


def corrupt_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches whose body is not a valid JSON array, to be fetched again."""
    return ops.corrupt_fetches(tables.listing_pages(spark, tables_dir))


def land_complete_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the pull of the fetch log if an attempt gets all pages whole; one row for each attempt."""
    pages = tables.listing_pages(spark, tables_dir)
    spec = LayerSpec(dataset="complete_pull", root=new_run_dir(spark, "complete-pull"))
    try:
        attempts = layers.land_complete_pull(spark, spec, lambda n: ops.answers_of_attempt(pages, n))
    except layers.IncompletePull as failure:
        attempts = failure.attempts
    return spark.createDataFrame(attempts, "attempt int, pages long, failed_pages long, outcome string, records long")


def page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, missing ids and distinct ids per counted page of the latest pull."""
    return ops.page_record_counts(tables.listing_pages(spark, tables_dir))


def page_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that needed more than one fetch: failed attempts and the wait for success."""
    return ops.retry_report(tables.listing_pages(spark, tables_dir))


PAGE_RETRY_REPORT_SQL = """
SELECT page, CAST(count(*) AS INTEGER) AS fetches,
       CAST(count(*) FILTER (WHERE http_status <> 200) AS INTEGER) AS errors,
       min(fetched_at) AS first_fetch_at,
       min(fetched_at) FILTER (WHERE http_status = 200) AS first_success_at,
       date_diff('millisecond', min(fetched_at), min(fetched_at) FILTER (WHERE http_status = 200)) AS wait_ms,
       coalesce(list_sort(list(DISTINCT http_status) FILTER (WHERE http_status <> 200)), []) AS statuses
FROM listing_pages GROUP BY page HAVING count(*) > 1
"""


def land_bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the latest pull's pages as the bronze snapshot and return the landed records.

    One row per array element of each counted body (status 200, greatest fetch_id
    per page); invalid bodies go to the bronze quarantine; the bronze stage is
    stamped in the run ledger.
    """
    root = new_run_dir(spark, "bronze")
    spec = LayerSpec(dataset=f"directory_{root.rsplit('-', 1)[-1]}", root=root)
    landed = layers.land_bronze_pages(spark, spec, tables.listing_pages(spark, tables_dir))
    stamp(spark, spec.ledger_path, spec.dataset, "bronze")
    return landed


def parse_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed all-text records of every successful fetch, one per object element."""
    return ops.parse_records(tables.listing_pages(spark, tables_dir))


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of the counted bodies with exactly the declared sixteen text columns."""
    el = ops.counted_elements(tables.listing_pages(spark, tables_dir), with_record=False).where(
        F.col("position").isNotNull())
    # Non-object elements carry no fields; every declared column is null for them.
    return conform(el, SILVER_SCHEMA, keep=("page", "position"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON value types present in the raw records versus the declared schema."""
    return ops.schema_drift(tables.listing_pages(spark, tables_dir), API_FIELDS)


def page_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of the latest pull that never had a successful fetch, to fetch again."""
    return ops.coverage_gaps(tables.listing_pages(spark, tables_dir))


PAGE_COVERAGE_GAPS_SQL = """
SELECT page, CAST(count(*) AS INTEGER) AS fetches, arg_max(http_status, (fetched_at, fetch_id)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM listing_pages GROUP BY page HAVING count(*) FILTER (WHERE http_status = 200) = 0
"""
