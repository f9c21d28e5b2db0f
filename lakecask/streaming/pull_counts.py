"""Row and listing counts per pull from landed records read as a stream.

Each micro-batch is reduced to one row per (snapshot_date, id) with its rows and
late rows and written to the state table partitioned by pull and epoch; a
replayed epoch overwrites its own partitions, so the state survives restarts and
no row is counted twice. Folding puts what many batches left into one file per
pull; readers then leave out the epochs that it covers. The batch then emits fresh totals for the pulls it
touched, reading only those pulls' state partitions, so late rows show up as an
updated count for their pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import checkpoint, path_exists
from ..sources import published
from ..sources.parquet import replace_partitions
from .common import file_stream, run_available

STATE_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])


def batch_state(rows: DataFrame) -> DataFrame:
    late = F.to_date("landed_at") > F.col("snapshot_date")
    return rows.groupBy("snapshot_date", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))


def _totals(state: DataFrame) -> DataFrame:
    return state.groupBy("snapshot_date").agg(
        F.sum("rows").alias("rows"), F.count_distinct("id").alias("listings"),
        F.sum("late_rows").alias("late_rows"))


FOLDED_SCHEMA = T.StructType([*STATE_SCHEMA, T.StructField("through_epoch", T.LongType())])


def live_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state of all batches: the folded part and the epochs after it, with their ``epoch``.

    An epoch that was folded and is then replayed after a restart writes its partitions
    again, with the same rows, and stays covered.
    """
    folded = published.read_published(spark, f"{state_path}_folded", FOLDED_SCHEMA)
    through = folded.agg(F.max("through_epoch")).first()[0]
    rows = folded.select(*STATE_SCHEMA.fieldNames(), F.col("through_epoch").alias("epoch"))
    if path_exists(spark, state_path):
        later = spark.read.schema(T.StructType([*STATE_SCHEMA, T.StructField("epoch", T.LongType())])).parquet(state_path)
        rows = rows.unionByName(later if through is None else later.where(F.col("epoch") > through))
    return rows


def fold_state(spark: SparkSession, state_path: str) -> None:
    """Put the state of all batches so far into one file per pull, without changing any count.

    It is for the time between two runs of the stream. The folded files and the last epoch
    that they cover are published in one step: a stop before it leaves the state as it
    was, and after it the older files aren't read any more.
    """
    state = live_state(spark, state_path)
    last = state.agg(F.max("epoch")).first()[0]
    if last is None:
        return
    folded = state.groupBy("snapshot_date", "id").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    published.replace_table(folded.withColumn("through_epoch", F.lit(last)), f"{state_path}_folded", ["snapshot_date"], one_file=True)


def state_files(spark: SparkSession, state_path: str) -> DataFrame:
    """(snapshot_date, state_files): how many files hold each pull's state."""
    return live_state(spark, state_path).select("snapshot_date", F.input_file_name().alias("file")).groupBy(
        "snapshot_date").agg(F.count_distinct("file").cast("int").alias("state_files"))


def stream_pull_counts(spark: SparkSession, source_path: str, schema: T.StructType, state_path: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       updates_path: str | None = None) -> None:
    """Fold every landed row available at ``source_path`` into the per-pull state.

    With ``updates_path``, each batch also writes the current totals of the pulls
    it touched to ``updates_path/epoch=<n>``.
    """
    stream = file_stream(spark, source_path, schema, files_per_batch)

    def write(batch: DataFrame, epoch: int) -> None:
        state = checkpoint(batch_state(batch).withColumn("epoch", F.lit(epoch)))
        replace_partitions(state, state_path, ["snapshot_date", "epoch"])
        if updates_path:
            touched = [r[0] for r in state.select("snapshot_date").distinct().collect()]
            current = live_state(spark, state_path).where(F.col("snapshot_date").isin(touched))
            _totals(current).write.mode("overwrite").parquet(f"{updates_path}/epoch={epoch}")

    run_available(stream, checkpoint_dir, write)


def pull_counts(spark: SparkSession, state_path: str) -> DataFrame:
    """Current counts per pull: rows, distinct non-null ids and late rows."""
    return _totals(live_state(spark, state_path))
