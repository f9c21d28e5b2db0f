"""Alerts for stages that don't follow the stage before them in time, from the run log as a stream.

Each successful run sets a deadline for the next stage. A deadline is judged once, by the
batch that takes the log past it. For that only the log's tail has to be kept: the rows
whose deadlines are still open, which are also all that can answer a deadline. Tail and
alerts are published together with the number of the batch, so a batch that runs again
after a stop neither repeats an alert nor loses one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpoint
from ..schema import STAGES
from ..sources import published
from .common import file_stream, run_available

LIMIT = dt.timedelta(minutes=30)
LOG_COLUMNS = ("run_id", "dataset", "stage", "started_at", "status")
ALERT_COLUMNS = ("run_id", "dataset", "stage", "overdue_stage", "deadline", "last_status")
#: Partition of the sink that holds the tail; the alerts of each batch are in a partition of their own.
TAIL = -1

SINK_SCHEMA = (T.StructType().add("run_id", "long").add("dataset", "string").add("stage", "string").add("started_at", "timestamp_ntz")
               .add("status", "string").add("overdue_stage", "string").add("deadline", "timestamp_ntz").add("last_status", "string")
               .add("last_batch", "long").add("batch", "long"))


def overdue_runs(log: DataFrame, limit: dt.timedelta = LIMIT) -> DataFrame:
    """Successful runs whose next stage didn't succeed from their start to ``limit`` later.

    ``last_status`` is that of the next stage's last row in this time. Runs meet only the rows
    of their own stretch of time and the one after it, so a dataset's whole log never meets itself.
    ``limit`` is in whole seconds.
    """
    second = lambda at: F.datediff(F.to_date(at), F.lit("1970-01-01")) * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    stretch = lambda at: F.floor(second(at) / int(limit.total_seconds()))
    started = F.col("started_at")
    following = F.create_map(*[F.lit(s) for pair in zip(STAGES, STAGES[1:]) for s in pair])
    runs = log.where((F.col("status") == "succeeded") & F.col("stage").isin(*STAGES[:-1])).select(
        "run_id", "dataset", "stage", following[F.col("stage")].alias("overdue_stage"), started.alias("_from"),
        (started + F.lit(limit)).alias("deadline")).distinct()
    runs = runs.withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(F.col("_from")), stretch(F.col("deadline"))))))
    answers = log.select(F.col("dataset").alias("_dataset"), F.col("stage").alias("_stage"), started.alias("_at"),
                         F.col("run_id").alias("_run"), F.col("status").alias("_status"), stretch(started).alias("_in"))
    met = (F.col("dataset") == F.col("_dataset")) & (F.col("overdue_stage") == F.col("_stage")) & (
        F.col("_stretch") == F.col("_in")) & F.col("_at").between(F.col("_from"), F.col("deadline"))
    return runs.join(answers, met, "left").groupBy("run_id", "dataset", "stage", "overdue_stage", "deadline").agg(
        F.max(F.struct("_at", "_run", "_status")).alias("_last"),
        F.max(F.coalesce(F.col("_status") == "succeeded", F.lit(False))).alias("_followed")).where("not _followed").select(
        "run_id", "dataset", "stage", "overdue_stage", "deadline", F.col("_last._status").alias("last_status"))


def judge_batch(spark: SparkSession, rows: DataFrame, batch: int, path: str, limit: dt.timedelta = LIMIT) -> None:
    """Publish the alerts that ``rows``, the next part of the log, make due."""
    tail = published.read_published(spark, path, SINK_SCHEMA).where(F.col("batch") == TAIL)
    done = tail.agg(F.max("last_batch")).first()[0]
    if done is not None and done >= batch:
        return  # published before a stop kept the stream from noting it
    log = checkpoint(tail.select(*LOG_COLUMNS).unionByName(rows.where(F.col("started_at").isNotNull()).select(*LOG_COLUMNS)))
    now = log.agg(F.max("started_at")).first()[0]
    if now is None:
        return
    passed = F.lit(now).cast("timestamp_ntz")
    alerts = overdue_runs(log, limit).where(F.col("deadline") < passed).withColumn("batch", F.lit(batch).cast("long"))
    still_open = log.where(F.col("started_at") + F.lit(limit) >= passed).withColumns(
        {"last_batch": F.lit(batch).cast("long"), "batch": F.lit(TAIL).cast("long")})
    both = alerts.unionByName(still_open, allowMissingColumns=True)
    published.replace_partitions(both.select(SINK_SCHEMA.fieldNames()), path, "batch")


def stream_alerts(spark: SparkSession, source_path: str, schema: T.StructType, path: str, checkpoint_dir: str,
                  files_per_batch: int | None = None, limit: dt.timedelta = LIMIT) -> None:
    """Judge all of the run log that has arrived at ``source_path``, in the order of ``started_at``."""
    run_available(file_stream(spark, source_path, schema, files_per_batch), checkpoint_dir,
                  lambda rows, batch: judge_batch(spark, rows, batch, path, limit))


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return published.read_published(spark, path, SINK_SCHEMA).where(F.col("batch") != TAIL).select(*ALERT_COLUMNS)
