"""Places, types, phones, web hosts and coordinates: normalisation and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.coords import coordinate_status, parse_decimal
from ..functions.text import (is_null_or_blank, normalize_type, phone_digits, place_key,
                              trim_lower, website_host)
from ..runtime import join_small
from ..schema import LANDED_COLUMNS
from .versions import pick_greatest


def spelling_counts(df: DataFrame, column: str, normalised, out: str) -> DataFrame:
    """One row per distinct raw value (null once): the value, its normal form and its rows."""
    return df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", normalised(F.col("raw")).alias(out), "rows")


def brewery_type_spellings(df: DataFrame) -> DataFrame:
    return spelling_counts(df, "brewery_type", normalize_type, "normalized")


def phone_spellings(df: DataFrame) -> DataFrame:
    return spelling_counts(df, "phone", phone_digits, "digits")


def website_spellings(df: DataFrame) -> DataFrame:
    return spelling_counts(df, "website_url", website_host, "host")


def area_lookup(geo: DataFrame) -> DataFrame:
    """(country key, state key, state_code): each area under its name and under its code."""
    code = F.element_at(F.split(F.col("state_code"), "-", 2), 2)
    by_name = geo.select(place_key("country").alias("_ck"), place_key("state").alias("_sk"), "state_code")
    by_code = geo.select(place_key("country").alias("_ck"), place_key(code).alias("_sk"), "state_code")
    both = by_name.unionByName(by_code)
    # A key naming two areas resolves to the least code, so every key is unique.
    return both.groupBy("_ck", "_sk").agg(F.min("state_code").alias("state_code"))


def resolve_places(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Per distinct raw (country, state_province, state): the matched state code and rows.

    Matching ignores case and surrounding spaces; ``state`` is tried first, then
    ``state_province``. Only the distinct triples reach the lookup join.
    """
    triples = df.groupBy("country", "state_province", "state").agg(F.count(F.lit(1)).alias("rows"))
    lookup = area_lookup(geo)
    by_state = lookup.select(F.col("_ck").alias("_c1"), F.col("_sk").alias("_s1"),
                             F.col("state_code").alias("_by_state"))
    by_prov = lookup.select(F.col("_ck").alias("_c2"), F.col("_sk").alias("_s2"),
                            F.col("state_code").alias("_by_prov"))
    t = triples.withColumns({"_c": place_key("country"), "_st": place_key("state"),
                             "_sp": place_key("state_province")})
    n = lookup.count()
    side1 = F.broadcast(by_state) if n <= 1_000_000 else by_state
    side2 = F.broadcast(by_prov) if n <= 1_000_000 else by_prov
    j = (t.join(side1, (F.col("_c") == F.col("_c1")) & (F.col("_st") == F.col("_s1")), "left")
         .join(side2, (F.col("_c") == F.col("_c2")) & (F.col("_sp") == F.col("_s2")), "left"))
    return j.select("country", "state_province", "state",
                    F.coalesce("_by_state", "_by_prov").alias("state_code"), "rows")


def unique_areas(geo: DataFrame) -> DataFrame:
    """One area per exact (country, state) name pair."""
    return pick_greatest(geo.select("country", "state", "state_code", "lat_min", "lat_max",
                                    "lon_min", "lon_max"),
                         ["country", "state"], ["state_code"])


def classify_coordinates(df: DataFrame, geo: DataFrame) -> DataFrame:
    """``df`` with parsed ``lat``/``lon`` and a location ``status``, first failing rule wins:
    missing, unparseable, out_of_range, zero, unknown_place, outside_state, else ok.

    The place box comes from an exact (country, state_province) match in ``geo``,
    joined by a size-checked broadcast.
    """
    areas = unique_areas(geo).select(
        F.col("country").alias("_g_country"), F.col("state").alias("_g_state"),
        "lat_min", "lat_max", "lon_min", "lon_max", F.lit(True).alias("_known"))
    with_box = join_small(
        df, areas,
        on=(df["country"] == areas["_g_country"]) & (df["state_province"] == areas["_g_state"]),
        how="left", max_rows=1_000_000)
    lat, lon = parse_decimal(F.col("latitude")), parse_decimal(F.col("longitude"))
    with_box = with_box.withColumns({"lat": lat, "lon": lon})
    status = coordinate_status(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"),
                               F.col("_known").isNotNull(), F.col("lat_min"), F.col("lat_max"),
                               F.col("lon_min"), F.col("lon_max"))
    return with_box.withColumn("status", status).drop(
        "_g_country", "_g_state", "lat_min", "lat_max", "lon_min", "lon_max", "_known")


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """``df`` (landed rows) with ``reason``: the first rule a row breaks, or null.

    Rules in order: null_id (null or blank id), repeated_row (an exact copy of an
    earlier row; one row of each set of copies is kept), missing_name (null or
    blank), bad_coordinates (unparseable, out of range or zero). Copies are found
    by a grouped aggregate keeping the least row number of each set, joined back
    on that unique row number, so a set of copies of any size costs one group.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    keepers = rows.groupBy(*LANDED_COLUMNS).agg(F.min("_row").alias("_row")).select(
        "_row", F.lit(True).alias("_kept"))
    marked = rows.join(keepers, "_row", "left")
    problem = coordinate_status(F.col("latitude"), F.col("longitude"),
                                parse_decimal(F.col("latitude")), parse_decimal(F.col("longitude")),
                                F.lit(True), F.lit(-90.0), F.lit(90.0), F.lit(-180.0), F.lit(180.0))
    reason = (F.when(is_null_or_blank(F.col("id")), "null_id")
              .when(F.col("_kept").isNull(), "repeated_row")
              .when(is_null_or_blank(F.col("name")), "missing_name")
              .when(problem.isin("unparseable", "out_of_range", "zero"), "bad_coordinates"))
    return marked.withColumn("reason", reason).drop("_row", "_kept")


def state_mismatches(df: DataFrame) -> DataFrame:
    """Raw (country, state_province, state) triples whose state and state_province
    disagree beyond case and surrounding spaces, with rows and distinct ids."""
    a, b = trim_lower(F.col("state")), trim_lower(F.col("state_province"))
    mismatch = (a != b) | (a.isNull() != b.isNull())
    return df.where(mismatch).groupBy("country", "state_province", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"))


def distinct_listing_rollup(df: DataFrame) -> DataFrame:
    """Distinct ids per (country, state), per country and overall, with a ``level`` column."""
    g = df.where(F.col("id").isNotNull()).rollup("country", "state").agg(
        F.count_distinct("id").alias("listings"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "country").otherwise("all")
    return g.select(level.alias("level"), "country", "state", "listings")


def type_shares(versions: DataFrame) -> DataFrame:
    """Share of each normalised type among the listings of each (country, state_province)."""
    counts = versions.groupBy("country", "state_province", trim_lower("brewery_type").alias("type")).agg(
        F.count(F.lit(1)).alias("listings"))
    place = Window.partitionBy("country", "state_province")
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(place))


def top_places(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (country, state_province) places with most distinct ids per country."""
    counts = (df.where(F.col("id").isNotNull() & F.col("country").isNotNull()
                       & F.col("state_province").isNotNull())
              .groupBy("country", "state_province").agg(F.count_distinct("id").alias("listings")))
    w = Window.partitionBy("country").orderBy(F.col("listings").desc(), F.col("state_province").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country", "rank", "state_province", "listings"))


def grid_density(classified: DataFrame) -> DataFrame:
    """Distinct ids per one-degree cell over rows with usable coordinates."""
    usable = classified.where(F.col("id").isNotNull() & F.col("status").isin("ok", "outside_state"))
    return usable.groupBy(F.floor("lat").cast("int").alias("cell_lat"),
                          F.floor("lon").cast("int").alias("cell_lon")).agg(
        F.count_distinct("id").alias("listings"))
