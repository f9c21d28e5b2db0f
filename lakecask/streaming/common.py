"""Shared pieces of the streaming jobs: sources, bucketed sink tables, run control."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import path_exists


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key; the sink tables are partitioned by it so one
    micro-batch rewrites only the buckets its keys fall in."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, path: str, wanted: int) -> int:
    """Number of buckets of the sink at ``path``.

    The first job to write the sink stores ``wanted`` beside it. Later ones get the stored
    number, so a restart with other settings still finds every key in its bucket.
    """
    kept = f"{path}/_buckets"
    if not path_exists(spark, f"{kept}/_SUCCESS"):
        spark.createDataFrame([(wanted,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(kept)
    return spark.read.schema("buckets int").parquet(kept).first()[0]


def rows_of_buckets(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of a sink in the buckets that ``keys`` fall in (partition-pruned)."""
    touched = [r[0] for r in keys.select("bucket").distinct().collect()]
    return table.where(F.col("bucket").isin(touched))


def run_available(stream: DataFrame, checkpoint_dir: str,
                  handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the source
    gives, then stop. Progress lives in ``checkpoint_dir``; rerunning resumes."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
