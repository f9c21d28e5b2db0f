"""Parquet tables that change all at once.

Every write puts its files into a new folder beside the old ones and then publishes, as
one small file, the list of folders that make up the table. A job that stops before that
last write leaves the table as it was, and running it again applies the whole change.
Readers hold on to the files they started with. Folders that no list names any more stay
until a retention job removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..runtime import file_names, path_exists


def _lists(spark: SparkSession, path: str) -> list[str]:
    return sorted(file_names(spark, f"{path}/_published"))


def published_folders(spark: SparkSession, path: str) -> list[str] | None:
    """The folders that make up the table, or None when nothing was published yet."""
    for name in reversed(_lists(spark, path)):
        if path_exists(spark, f"{path}/_published/{name}/_SUCCESS"):
            return [r[0] for r in spark.read.schema("folder string").parquet(f"{path}/_published/{name}").collect()]
    return None


def _publish(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    last = max((int(name) for name in _lists(spark, path)), default=0)
    spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1).write.parquet(
        f"{path}/_published/{last + 1:012d}")


def _write(df: DataFrame, path: str, by: Sequence[str], one_file: bool = False) -> str:
    folder = f"version=v-{uuid.uuid4().hex}"
    (df.repartition(*by) if one_file else df.hint("rebalance", *by)).write.partitionBy(*by).parquet(f"{path}/{folder}")
    return folder


def replace_table(df: DataFrame, path: str, by: Sequence[str], one_file: bool = False) -> None:
    """Make ``df``, partitioned by ``by``, the whole content of the table; it may read the table itself.

    With ``one_file`` each partition is a single file, written by one task.
    """
    _publish(df.sparkSession, path, [_write(df, path, by, one_file)])


def replace_partitions(df: DataFrame, path: str, by: str, emptied: Sequence[str] = ()) -> None:
    """Replace the partitions of column ``by`` that ``df`` holds; every other one stays.

    ``emptied`` names partition folders to drop even if ``df`` has no row for them. ``df``
    may read the table itself. All partitions change in the same moment. A table is written
    either this way or by ``replace_table``, not by both.
    """
    spark = df.sparkSession
    folder = _write(df, path, [by])
    now = {f.rsplit("/", 1)[-1]: f for f in published_folders(spark, path) or []}
    now = {name: f for name, f in now.items() if name not in emptied}
    now |= {name: f"{folder}/{name}" for name in file_names(spark, f"{path}/{folder}") if name.startswith(f"{by}=")}
    _publish(spark, path, list(now.values()))


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as last published; without rows or before the first write, an empty one."""
    folders = published_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).select(
        schema.fieldNames())
