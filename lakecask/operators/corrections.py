"""Which corrections the directory has taken over, and which records differ between two sources."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CHANGE_FIELDS

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def adopted_corrections(changes: DataFrame, versions: DataFrame, pulls: Sequence[dt.date]) -> DataFrame:
    """Each change with ``adopted_on``, the first pull after its day that shows it, and its ``outcome``.

    ``versions`` holds one row per id and pull, ``pulls`` the days of all pulls. An upsert shows
    in a pull that has the id with all its fields equal, a delete in one without the id. A
    change that no pull shows is ``superseded`` if its listing has a later one, else ``open``.
    Changes without a listing id are left out, and copies of a change count once.
    """
    days = F.array(*map(F.lit, sorted(pulls))).cast("array<date>")
    day_at = lambda place: F.get(days, place)
    once = changes.where(F.col("listing_id").isNotNull()).dropDuplicates(["change_id"]).withColumn("_day", F.to_date("changed_at"))

    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CHANGE_FIELDS]
    shown = once.where("op = 'upsert'").alias("c").join(versions.alias("v"), reduce(
        lambda a, b: a & b, same, F.col("c.listing_id") == F.col("v.id")) & (F.col("v.snapshot_date") > F.col("c._day")))
    upserts = shown.groupBy("change_id").agg(F.min("snapshot_date").alias("_on"))

    # The pulls of a listing fall into unbroken runs; a delete shows in the pull after the run it lies in.
    held = versions.select("id", (F.array_position(days, F.col("snapshot_date")) - 1).cast("int").alias("_first"))
    run = F.col("_first") - F.row_number().over(Window.partitionBy("id").orderBy("_first"))
    runs = held.withColumn("_run", run).withColumn("_last", F.max("_first").over(Window.partitionBy("id", "_run")))
    deletes = once.where("op = 'delete'").select("change_id", F.col("listing_id").alias("id"), F.size(
        F.filter(days, lambda d: d <= F.col("_day"))).alias("_first")).join(runs, ["id", "_first"], "left").select(
        "change_id", day_at(F.coalesce(F.col("_last") + 1, F.col("_first"))).alias("_on"))

    last = once.groupBy("listing_id").agg(F.max(F.struct("changed_at", "change_id")).alias("_latest"))
    outcome = F.when(F.col("_on").isNotNull(), "adopted").when(
        F.struct("changed_at", "change_id") < F.col("_latest"), "superseded").otherwise("open")
    return once.join(upserts.unionByName(deletes), "change_id", "left").join(last, "listing_id").withColumn(
        "outcome", outcome).withColumnRenamed("_on", "adopted_on").drop("_day", "_latest")


def same_number(a: Column, b: Column) -> Column:
    """Whether two texts are both numbers, written any way, of the same value."""
    same = a.try_cast("double") == b.try_cast("double")
    return F.coalesce(a.rlike(NUMBER) & b.rlike(NUMBER) & same, F.lit(False))


def differing_records(landed: DataFrame, api: DataFrame, fields: Sequence[str], numbers: Sequence[str], key: str = "id") -> DataFrame:
    """(key, kind, fields) for each key on which two sources disagree.

    Both hold one row per key. ``kind`` is ``not_landed``, ``not_in_api`` or ``differs``; then
    ``fields`` names the unequal ones, ascending. Null equals null, and text compares
    exactly, but in ``numbers`` equal values written differently agree.
    """
    unequal = lambda c: ~(F.col(f"l.{c}").eqNullSafe(F.col(f"a.{c}")) | (
        same_number(F.col(f"l.{c}"), F.col(f"a.{c}")) if c in numbers else F.lit(False)))
    both = landed.alias("l").join(api.alias("a"), F.col(f"l.{key}") == F.col(f"a.{key}"), "full")
    missing_l, missing_a = F.col(f"l.{key}").isNull(), F.col(f"a.{key}").isNull()
    names = F.filter(F.array(*[F.when(unequal(c), F.lit(c)) for c in sorted(fields)]), lambda name: name.isNotNull())
    kind = F.when(missing_l, "not_landed").when(missing_a, "not_in_api").otherwise("differs")
    none = F.array().cast("array<string>")
    return both.select(F.coalesce(f"l.{key}", f"a.{key}").alias(key), kind.alias("kind"), F.when(
        missing_l | missing_a, none).otherwise(names).alias("fields")).where((F.col("kind") != "differs") | (F.size("fields") > 0))
