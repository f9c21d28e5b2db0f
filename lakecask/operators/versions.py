"""Pull and version selection over landed records.

A pull is one ``snapshot_date``. A listing can land several times in a pull
(overlapping pages, late rows), so operators first reduce it to one version per
key. The reduction is a ``max`` over a struct in a grouped aggregate, which Spark
combines map-side before the shuffle: a hot key costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import join_small
from ..schema import LANDED_COLUMNS


def latest_pull_date(listings: DataFrame) -> dt.date | None:
    """The greatest ``snapshot_date``; one single-column aggregate job."""
    return listings.agg(F.max("snapshot_date")).first()[0]


def pull_as_of(listings: DataFrame, as_of) -> dt.date | None:
    """The greatest ``snapshot_date`` not after ``as_of``."""
    return (listings.where(F.col("snapshot_date") <= F.lit(as_of))
            .agg(F.max("snapshot_date")).first()[0])


def rows_of_pull(listings: DataFrame, pull_date) -> DataFrame:
    """Rows of one pull, as a literal filter the Parquet scan can push down."""
    if pull_date is None:
        return listings.limit(0)
    return listings.where(F.col("snapshot_date") == F.lit(pull_date))


def latest_pull(listings: DataFrame) -> DataFrame:
    """Rows of the greatest pull."""
    return rows_of_pull(listings, latest_pull_date(listings))


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (compared in order, nulls first).

    ``carry`` lists further columns taken from the chosen row; by default all
    columns not in ``keys`` or ``order``.
    """
    keys, order = list(keys), list(order)
    if carry is None:
        carry = [c for c in df.columns if c not in keys and c not in order]
    fields = order + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def version_order(first: Sequence[str] = ("landed_at",), exclude: Sequence[str] = ("id", "snapshot_date")):
    """Tie-break order: ``first`` then the remaining landed columns in table order."""
    rest = [c for c in LANDED_COLUMNS if c not in first and c not in exclude]
    return list(first) + rest


def versions_per_pull(listings: DataFrame) -> DataFrame:
    """One version per (id, snapshot_date) for non-null ids: greatest landed_at, then
    greatest by the other columns in table order, nulls first."""
    df = listings.where(F.col("id").isNotNull())
    return pick_greatest(df, ["id", "snapshot_date"], version_order())


def latest_version(listings: DataFrame) -> DataFrame:
    """One version per id across all pulls: greatest snapshot_date, then as per pull."""
    df = listings.where(F.col("id").isNotNull())
    return pick_greatest(df, ["id"], version_order(first=("snapshot_date", "landed_at"), exclude=("id",)))


def pull_calendar(listings: DataFrame) -> DataFrame:
    """Distinct pulls in order: ``snapshot_date``, ``pull_index`` (1-based),
    ``previous_date`` and ``next_date``.

    Its size is the number of pulls, not the number of rows. The global window
    runs over those few distinct dates only.
    """
    w = Window.orderBy("snapshot_date")
    return (listings.select("snapshot_date").distinct()
            .select("snapshot_date",
                    F.row_number().over(w).alias("pull_index"),
                    F.lag("snapshot_date").over(w).alias("previous_date"),
                    F.lead("snapshot_date").over(w).alias("next_date")))


def with_pull_calendar(df: DataFrame, calendar: DataFrame, on: str = "snapshot_date") -> DataFrame:
    """Attach pull order columns to ``df`` by a size-checked broadcast join."""
    cal = calendar if on == "snapshot_date" else calendar.withColumnRenamed("snapshot_date", on)
    return join_small(df, cal, on=on, how="left", max_rows=100_000)
