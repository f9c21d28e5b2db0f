"""Partitioned Parquet tables: whole-table overwrite, per-partition replace and reads."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned by ``by`` in order.

    Static overwrite removes every old partition, including ones the new data
    lacks. The ``rebalance`` hint lets AQE shuffle rows by the partition values
    into evenly sized tasks (splitting a hot partition), so each partition folder
    gets a few large files instead of one small file per task.
    """
    by = list(by)
    (df.hint("rebalance", *by).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*by)
     .parquet(path))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; every other partition stays.

    A rerun with the same input rewrites the same partitions, so loading twice
    leaves exactly one copy.
    """
    by = list(by)
    (df.hint("rebalance", *by).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet table.

    With ``schema`` (partition columns included) the partition values keep their
    declared types (a state '01' stays text) and a table folder without any data
    file reads as zero rows instead of failing.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)
