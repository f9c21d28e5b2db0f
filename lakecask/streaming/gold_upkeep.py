"""Gold counts that follow the correction feed, without counting the directory again.

A batch of corrections changes the counts only of the groups that its listings leave or
join. These differences are stored before the directory changes, and the gold table carries
the number of the last batch it holds. So a batch that runs again after a stop at any step
goes on where it stopped, and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import winning_changes
from ..runtime import checkpoint
from ..schema import PARTITION_COLUMNS
from ..sources import published
from .change_merge import TARGET_SCHEMA, initialise_target, merge_batch, with_winners
from .common import bucket_count, bucket_of, file_stream, rows_of_buckets, run_available

DIMS = ("brewery_type", "country", "state")
COUNTS = T.StructType().add("brewery_type", "string").add("country", "string").add("state", "string").add("aggregated", "long")
#: ``bucket`` of the single row that tells, in ``aggregated``, which batch the table holds last.
PROGRESS = -1
GOLD_SCHEMA = T.StructType([*COUNTS.fields, T.StructField("bucket", T.IntegerType())])


def _groups(rows: DataFrame, change: int, prefix: str = "") -> DataFrame:
    """The gold group of each row, null for an empty place, with the ``change`` it makes."""
    value = lambda c: F.nullif(F.col(prefix + c), F.lit("")) if c in PARTITION_COLUMNS else F.col(prefix + c)
    return rows.select(*[value(c).alias(c) for c in DIMS], F.lit(change).cast("long").alias("aggregated"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DIMS).agg(F.sum("aggregated").alias("aggregated")).where("aggregated <> 0")


def _publish(spark: SparkSession, counts: DataFrame, root: str, batch: int, emptied: list[str]) -> None:
    progress = spark.createDataFrame([(None, None, None, batch, PROGRESS)], GOLD_SCHEMA)
    published.replace_partitions(counts.select(GOLD_SCHEMA.fieldNames()).unionByName(progress), f"{root}/gold", "bucket", emptied)


def initialise(base: DataFrame, root: str, buckets: int) -> None:
    """Store the directory (one row per listing) and its gold counts under ``root``."""
    initialise_target(base, f"{root}/directory", buckets)
    buckets = bucket_count(base.sparkSession, f"{root}/directory", buckets)
    _publish(base.sparkSession, _summed(_groups(base, 1)).withColumn("bucket", bucket_of(F.struct(*DIMS), buckets)), root, -1, [])


def differences(current: DataFrame, winners: DataFrame) -> DataFrame:
    """How the counts change when ``winners``, one change per listing, meet the ``current`` directory."""
    applied = with_winners(current, winners).where("_newer")
    return _summed(_groups(applied.where("not deleted"), -1).unionByName(_groups(applied.where("_op = 'upsert'"), 1, "_new_")))


def apply_batch(spark: SparkSession, changes: DataFrame, batch: int, root: str, buckets: int) -> None:
    """Bring the directory and its gold counts up to date with one batch of corrections."""
    directory, kept = f"{root}/directory", f"{root}/differences/{batch}"
    buckets = bucket_count(spark, directory, buckets)
    gold = published.read_published(spark, f"{root}/gold", GOLD_SCHEMA)
    if gold.where(F.col("bucket") == PROGRESS).agg(F.max("aggregated")).first()[0] >= batch:
        return
    if published.published_folders(spark, kept) is None:
        winners = checkpoint(winning_changes(changes).withColumn("bucket", bucket_of(F.col("listing_id"), buckets)))
        current = rows_of_buckets(published.read_published(spark, directory, TARGET_SCHEMA), winners)
        published.replace_table(differences(current, winners), kept, [])
    merge_batch(spark, changes, directory, buckets)
    changed = published.read_published(spark, kept, COUNTS).withColumn("bucket", bucket_of(F.struct(*DIMS), buckets))
    touched = [r[0] for r in changed.select("bucket").distinct().collect()]
    old = gold.where(F.col("bucket").isin(touched))
    counts = _summed(old.select(*COUNTS.fieldNames()).unionByName(changed.drop("bucket"))).withColumn(
        "bucket", bucket_of(F.struct(*DIMS), buckets))
    _publish(spark, counts, root, batch, [f"bucket={b}" for b in touched])


def stream_gold(spark: SparkSession, source_path: str, schema: T.StructType, root: str, checkpoint_dir: str,
                buckets: int = 16, files_per_batch: int | None = None) -> None:
    """Take in every correction that has arrived at ``source_path``."""
    run_available(file_stream(spark, source_path, schema, files_per_batch), checkpoint_dir,
                  lambda changes, batch: apply_batch(spark, changes, batch, root, buckets))


def gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """The gold table as it stands: listings per brewery type, country and state."""
    return published.read_published(spark, f"{root}/gold", GOLD_SCHEMA).where(F.col("bucket") != PROGRESS).select(*DIMS, "aggregated")
