"""Continuous merge of the correction feed into the directory table.

The target table keeps, for every listing, its current record, a tombstone flag
and the (changed_at, change_id) of the change applied last. A micro-batch first
reduces its changes to one winner per listing, then publishes new versions of only the
target buckets those listings fall in: a winner applies only when it is greater than the
change already applied, so late, replayed or re-executed batches have no effect
and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import winning_changes
from ..runtime import checkpoint
from ..schema import API_FIELDS, CHANGE_FIELDS, PARTITION_COLUMNS
from ..sources import published
from .common import bucket_count, bucket_of, file_stream, rows_of_buckets, run_available

TARGET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in API_FIELDS]
    + [T.StructField("deleted", T.BooleanType()),
       T.StructField("applied_at", T.TimestampNTZType()),
       T.StructField("applied_change_id", T.LongType()),
       T.StructField("bucket", T.IntegerType())]
)


def initialise_target(base: DataFrame, target_path: str, buckets: int) -> None:
    """Write the base directory (one row per listing) as the bucketed target table."""
    init = base.select(*API_FIELDS, F.lit(False).alias("deleted"),
                       F.lit(None).cast("timestamp_ntz").alias("applied_at"),
                       F.lit(None).cast("bigint").alias("applied_change_id"),
                       bucket_of(F.col("id"), bucket_count(base.sparkSession, target_path, buckets)).alias("bucket"))
    published.replace_partitions(init, target_path, "bucket")


def with_winners(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Target rows beside the changes to their listings; ``_newer`` tells which changes still apply."""
    w = winners.select(F.col("listing_id").alias("id"), F.col("op").alias("_op"),
                       F.col("changed_at").alias("_at"), F.col("change_id").alias("_cid"),
                       *[F.col(c).alias(f"_new_{c}") for c in CHANGE_FIELDS])
    return current.join(w, "id", "full").withColumn("_newer", F.col("_op").isNotNull() & (
        F.col("applied_at").isNull()
        | (F.struct(F.col("_at"), F.col("_cid")) > F.struct(F.col("applied_at"), F.col("applied_change_id")))))


def merge_batch(spark: SparkSession, changes: DataFrame, target_path: str, buckets: int) -> None:
    """Apply one micro-batch of changes to the touched buckets of the target."""
    buckets = bucket_count(spark, target_path, buckets)
    winners = checkpoint(winning_changes(changes).withColumn("bucket", bucket_of(F.col("listing_id"), buckets)))
    current = rows_of_buckets(published.read_published(spark, target_path, TARGET_SCHEMA), winners)
    j = with_winners(current, winners)
    newer = F.col("_newer")
    upsert = newer & (F.col("_op") == "upsert")
    delete = newer & (F.col("_op") == "delete")
    cols = [F.col("id")]
    for c in API_FIELDS[1:]:
        if c in CHANGE_FIELDS:
            cols.append(F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [
        F.when(upsert, F.lit(False)).when(delete, F.lit(True))
        .otherwise(F.coalesce(F.col("deleted"), F.lit(True))).alias("deleted"),
        F.when(newer, F.col("_at")).otherwise(F.col("applied_at")).alias("applied_at"),
        F.when(newer, F.col("_cid")).otherwise(F.col("applied_change_id")).alias("applied_change_id"),
        bucket_of(F.col("id"), buckets).alias("bucket"),
    ]
    published.replace_partitions(j.select(*cols), target_path, "bucket")


def stream_changes(spark: SparkSession, source_path: str, schema: T.StructType, target_path: str,
                   checkpoint_dir: str, buckets: int = 16, files_per_batch: int | None = None) -> None:
    """Consume every change available at ``source_path`` into the target table."""
    stream = file_stream(spark, source_path, schema, files_per_batch)
    run_available(stream, checkpoint_dir,
                  lambda batch, epoch: merge_batch(spark, batch, target_path, buckets))


def current_records(spark: SparkSession, target_path: str) -> DataFrame:
    """The live directory: target rows that are not tombstones.

    An empty country or state is null, as in the tables partitioned by them.
    """
    t = published.read_published(spark, target_path, TARGET_SCHEMA)
    return t.where(~F.col("deleted")).select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in PARTITION_COLUMNS else c for c in API_FIELDS])
