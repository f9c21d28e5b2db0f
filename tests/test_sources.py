"""Readers, writers and catalog operations on small tables built in the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from pyspark.sql import types as T
from lakecask.sources import parquet

STATES = ["", None, "a/b", "New York", "01", " Velmora", "São Tomé", "x=y"]


def partition_rows(spark, states):
    return spark.createDataFrame([(str(i), "C", s) for i, s in enumerate(states)],
                                 "id string, country string, state string")


def test_partition_values_round_trip(spark, scratch):
    path = f"{scratch}/t"
    parquet.write_partitioned(partition_rows(spark, STATES), path, ["country", "state"])
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "country", "state")])
    got = {r.id: r.state for r in parquet.read_partitioned(spark, path, schema).collect()}
    expected = {str(i): (None if s == "" else s) for i, s in enumerate(STATES)}
    assert got == expected


def test_overwrite_removes_vanished_partitions(spark, scratch):
    path = f"{scratch}/t"
    parquet.write_partitioned(partition_rows(spark, ["a", "b"]), path, ["country", "state"])
    parquet.write_partitioned(partition_rows(spark, ["b"]), path, ["country", "state"])
    assert sorted(os.listdir(f"{path}/country=C")) == ["state=b"]
    assert parquet.read_partitioned(spark, path).count() == 1


def test_read_partitioned_empty_table(spark, scratch):
    path = f"{scratch}/none"
    os.makedirs(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "country", "state")])
    df = parquet.read_partitioned(spark, path, schema)
    assert df.columns == ["id", "country", "state"] and df.count() == 0


def test_replace_partitions_touches_only_loaded(spark, scratch):
    path = f"{scratch}/h"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "d int, v string")
    parquet.replace_partitions(df, path, ["d"])
    parquet.replace_partitions(spark.createDataFrame([(1, "c")], "d int, v string"), path, ["d"])
    parquet.replace_partitions(spark.createDataFrame([(1, "c")], "d int, v string"), path, ["d"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("d", "v").collect()) == [(1, "c"), (2, "b")]
