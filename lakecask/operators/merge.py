"""Applying the correction feed (upserts and deletes) to the current directory.

The winning change per listing is the greatest (changed_at, change_id): a
map-side-combined ``max``, so replays and arrival order do not matter and a
listing with millions of changes still reduces to one row per task before the
shuffle. The base and the winners are then joined once on the listing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import API_FIELDS, CHANGE_FIELDS
from .versions import pick_greatest


def winning_changes(changes: DataFrame) -> DataFrame:
    """One change per listing: greatest changed_at, then greatest change_id."""
    c = changes.where(F.col("listing_id").isNotNull())
    return pick_greatest(c, ["listing_id"], ["changed_at", "change_id"], carry=["op", *CHANGE_FIELDS])


def apply_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Current records after applying the winning change of each listing.

    A winning delete removes the listing; a winning upsert replaces the change
    fields (nulls included) and keeps the other API fields from the base (null
    when the listing was not in the base). Listings without changes keep their
    base row.
    """
    w = winners.select(F.col("listing_id").alias("id"), F.col("op").alias("_op"),
                       *[F.col(c).alias(f"_new_{c}") for c in CHANGE_FIELDS])
    j = base.select(*API_FIELDS, F.lit(True).alias("_in_base")).join(w, "id", "full")
    upsert = F.col("_op") == "upsert"
    cols = [F.col("id")] + [
        (F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in CHANGE_FIELDS else F.col(c)).alias(c)
        for c in API_FIELDS if c != "id"
    ]
    keep = (F.col("_op").isNull() & F.col("_in_base")) | upsert
    return j.where(keep).select(*cols)
