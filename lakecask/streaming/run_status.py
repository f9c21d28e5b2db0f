"""How far each dataset's daily run got, from the run log read as a stream.

A streaming aggregation per (dataset, day) keeps one flag per stage and the
failed-attempt count in Spark's state store; every micro-batch rewrites the
complete, small result table, so the sink is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import STAGES
from .common import file_stream, run_available


def day_status(log: DataFrame) -> DataFrame:
    """Per dataset and day: flags of succeeded stages and failed attempts (stream or batch)."""
    ok = F.col("status") == "succeeded"
    return log.groupBy("dataset", F.to_date("started_at").alias("day")).agg(
        *[F.max(F.when(ok & (F.col("stage") == s), 1).otherwise(0)).alias(f"_{s}") for s in STAGES],
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("failed_attempts"),
    )


def finish_status(flags: DataFrame) -> DataFrame:
    """Turn stage flags into stages_done, last_stage and complete."""
    done = sum(F.col(f"_{s}") for s in STAGES)
    last = F.lit(None).cast("string")
    for s in STAGES:
        last = F.when(F.col(f"_{s}") == 1, F.lit(s)).otherwise(last)
    return flags.select("dataset", "day", done.cast("int").alias("stages_done"), last.alias("last_stage"),
                        (F.col("_gold") == 1).alias("complete"), "failed_attempts")


def stream_run_status(spark: SparkSession, source_path: str, schema: T.StructType, target_path: str,
                      checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Maintain the run-day status table from the run log stream."""
    stream = day_status(file_stream(spark, source_path, schema, files_per_batch))

    def write(batch: DataFrame, epoch: int) -> None:
        finish_status(batch).write.mode("overwrite").parquet(target_path)

    run_available(stream, checkpoint_dir, write, output_mode="complete")
