"""Read the named Parquet tables of a directory folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed directory records: one row per record per pull."""
    return read_named(spark, tables_dir, "listings")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HTTP fetch log of the latest pull, one row per fetch of one page."""
    return read_named(spark, tables_dir, "listing_pages")


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction feed: upserts and deletes of directory records."""
    return read_named(spark, tables_dir, "listing_changes")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only log of stage runs, one row per attempt."""
    return read_named(spark, tables_dir, "run_log")


def run_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored wide run state: one item per dataset, one text timestamp per stage."""
    return read_named(spark, tables_dir, "run_state")


def geo_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference list of states with their country and coordinate box."""
    return read_named(spark, tables_dir, "geo_areas")
