"""Incremental landing of the page fetch log, exactly once across restarts.

The landed table holds, per page, the records of its winning fetch (status 200,
greatest fetch_id seen so far) and is partitioned by a bucket of the page
number. A micro-batch writes new versions of only the buckets of the pages it brings and
publishes them together, so each page's records are replaced in one step; a page whose winning body is invalid
keeps a marker row (no position) so an older valid fetch arriving later cannot
take its place. Invalid bodies are also written to a quarantine folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_pages import explode_bodies
from ..operators.versions import pick_greatest
from ..runtime import checkpoint
from ..sources import published
from .common import bucket_count, bucket_of, file_stream, rows_of_buckets, run_available

LANDED_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])


def land_batch(spark: SparkSession, fetches: DataFrame, epoch: int, landed_path: str,
               quarantine_path: str, buckets: int) -> None:
    """Land one micro-batch of fetches into the touched buckets of the landed table.

    The quarantine comes first and holds all invalid bodies of the batch, whatever has
    landed already, so running a batch again writes the same quarantine.
    """
    ok = fetches.where(F.col("http_status") == 200).select("page", "fetch_id", "body")
    best = pick_greatest(ok, ["page"], ["fetch_id"], carry=["body"]).withColumn(
        "bucket", bucket_of(F.col("page"), bucket_count(spark, landed_path, buckets)))
    parsed = checkpoint(explode_bodies(best, keep=("page", "fetch_id", "bucket"), with_fields=True))
    bad = parsed.where(F.col("body_kind") != "array").select("page", "fetch_id", "body_kind")
    bad.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")

    current = rows_of_buckets(published.read_published(spark, landed_path, LANDED_SCHEMA), parsed)
    held = current.groupBy("page").agg(F.max("fetch_id").alias("_held"))
    new_rows = parsed.join(held, "page", "left").where(
        F.col("_held").isNull() | (F.col("fetch_id") > F.col("_held"))).select(
        "page", "fetch_id", "position", F.when(F.col("is_object"), F.col("id")).alias("id"), "record", "bucket")
    kept = current.join(new_rows.select("page").distinct(), "page", "left_anti")
    published.replace_partitions(kept.unionByName(new_rows), landed_path, "bucket")


def stream_pages(spark: SparkSession, source_path: str, schema: T.StructType, landed_path: str,
                 quarantine_path: str, checkpoint_dir: str, buckets: int = 16,
                 files_per_batch: int | None = None) -> None:
    """Land every fetch available at ``source_path``; a rerun resumes after the last batch."""
    stream = file_stream(spark, source_path, schema, files_per_batch)
    run_available(stream, checkpoint_dir,
                  lambda batch, epoch: land_batch(spark, batch, epoch, landed_path, quarantine_path, buckets))


def landed_records(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed bronze records: page, position, id and the element's JSON text."""
    t = published.read_published(spark, landed_path, LANDED_SCHEMA)
    return t.where(F.col("position").isNotNull()).select("page", "position", "id", "record")
