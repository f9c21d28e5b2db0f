"""Layer jobs end to end: properties of the published tables and the daily run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lakecask.plans import layers
from lakecask.plans.spec import LayerSpec
from lakecask.runtime import new_run_dir
from lakecask.schema import API_FIELDS


def small_bronze(spark):
    # Made-up directory records, with a repeated row, a null id and odd places.
    rows = [("1", "A", "micro", "C", "s"), ("1", "A", "micro", "C", "s"), (None, "B", None, "C", ""),
            ("2", "X", "MICRO", "C", "a/b"), ("3", "Y", "micro ", None, "01")]
    df = spark.createDataFrame(rows, "id string, name string, brewery_type string, country string, state string")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in API_FIELDS])


@pytest.fixture()
def spec(spark):
    root = new_run_dir(spark, "test-layers")
    return LayerSpec(dataset=f"t_{root.rsplit('-', 1)[-1]}", root=root)


def test_rerun_changes_nothing(spark, spec):
    layers.land_bronze(spark, spec, small_bronze(spark))
    first = Counter(tuple(r) for r in layers.build_silver(spark, spec).collect())
    second = Counter(tuple(r) for r in layers.build_silver(spark, spec).collect())
    assert first == second


def test_gate_passes_on_clean_silver(spark, spec):
    layers.land_bronze(spark, spec, small_bronze(spark).where(F.col("id").isin("2", "3")))
    layers.build_silver(spark, spec)
    gate = layers.enforce_gate(spark, spec)
    assert all(r["passed"] for r in gate.checks)
    assert layers.build_gold(spark, spec, gate).count() == 2
    assert layers.passed_gate(spark, spec).silver_version == gate.silver_version
    layers.build_silver(spark, spec)
    assert layers.passed_gate(spark, spec) is None
    with pytest.raises(layers.StageFailed):  # the proof holds for the earlier silver only
        layers.build_gold(spark, spec, gate)
