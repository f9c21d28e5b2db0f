"""Hot keys: one listing, phone or copy set holding a third of all rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lakecask.operators.places import quarantine_reasons
from lakecask.operators.versions import versions_per_pull
from lakecask.schema import LANDED_COLUMNS, LANDED_SCHEMA

N = 30_000


def skewed_rows(spark):
    """Made-up landed rows: id 'hot' holds a third of the rows (half of them exact copies) and
    one phone is shared by two thirds of the rows."""
    base = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("id-"), F.col("id").cast("string"))).alias("id"),
        F.lit(dt.date(2026, 3, 31)).alias("snapshot_date"),
        F.when(F.col("id") % 6 == 0, F.lit(dt.datetime(2026, 3, 31, 1)))
        .otherwise(F.lit(dt.datetime(2026, 3, 31, 2)) + F.make_interval(secs=(F.col("id") % 1000).cast("int")))
        .cast("timestamp_ntz").alias("landed_at"),
        F.lit("Hot Brewing").alias("name"),
        F.when(F.col("id") % 3 < 2, F.lit("(555) 010-0100")).otherwise(F.col("id").cast("string")).alias("phone"),
    )
    cols = [F.col(c) if c in base.columns else F.lit(None).cast(LANDED_SCHEMA[c].dataType).alias(c)
            for c in LANDED_COLUMNS]
    return base.select(*cols)


def test_versions_reduce_hot_key_map_side(spark):
    df = skewed_rows(spark)
    v = versions_per_pull(df)
    plan = v._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan
    hot = v.where(F.col("id") == "hot").collect()
    assert len(hot) == 1 and hot[0].landed_at == dt.datetime(2026, 3, 31, 2, 16, 39)
    assert v.count() == 1 + (N - N // 3)
