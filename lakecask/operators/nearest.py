"""The nearest other place of every place on a sphere."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import checkpoint

EARTH_RADIUS_KM = 6371.0
#: Places that one of the first cells may hold, and how much wider the cells get each time.
CROWDED, WIDER = 32, 4
#: No cell is smaller than this part of the radius (under a millimetre on earth).
FINEST = 1e-10


def _cells(place: str, size: float) -> list[Column]:
    return [F.floor(F.col(f"{place}.{axis}") / size).alias(f"cell_{axis}") for axis in "xyz"]


def nearest_others(places: DataFrame, key: str = "id", lat: str = "lat", lon: str = "lon",
                   radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """(key, nearest_<key>, distance_km) for each row, provided that another one exists.

    Keys are unique and coordinates are degrees. Places are points in space, so the poles
    and the 180-degree meridian are like everywhere else, and straight distances order
    them as great circles do.

    Rows at one place are answered at once. The others are looked up in a grid of cubes:
    all places within a cube's width lie in the cubes around, so a neighbour that near is
    the nearest. Whoever finds none looks again in wider cubes. Those left are then at
    least a former width apart, which leaves few of them in each cube however many places
    it holds: no step compares all places of a crowded area with each other.
    """
    at = F.struct((F.cos(F.radians(lat)) * F.cos(F.radians(lon))).alias("x"),
                  (F.cos(F.radians(lat)) * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z"))
    rows = places.select(F.col(key).alias("key"), F.col(lat).cast("double").alias(lat), F.col(lon).cast("double").alias(lon))
    shared = checkpoint(rows.groupBy(lat, lon).agg(F.min("key").alias("key"), F.max("key").alias("last")).withColumn("at", at))
    together = rows.join(shared.where(F.col("key") != F.col("last")).select(lat, lon, F.col("key").alias("first"), "last"), [lat, lon])
    found = [together.select("key", F.when(F.col("key") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("other"),
                             F.lit(0.0).alias("square"))]

    everywhere = shared.select(F.col("key").alias("other"), F.col("at").alias("there"))
    size = math.sqrt(4 * math.pi / max(1, everywhere.count()))
    while size > FINEST and (everywhere.groupBy(*_cells("there", size)).count().agg(F.max("count")).first()[0] or 0) > CROWDED:
        size /= WIDER
    waiting = checkpoint(shared.where(F.col("key") == F.col("last")).select("key", "at"))
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    while size < 2 * WIDER and not waiting.isEmpty():
        asked = waiting.select("key", "at", *_cells("at", size))
        for axis in "xyz":
            asked = asked.withColumn("_step", around).withColumn(f"cell_{axis}", F.col(f"cell_{axis}") + F.col("_step")).drop("_step")
        square = reduce(lambda a, b: a + b, [F.pow(F.col(f"at.{axis}") - F.col(f"there.{axis}"), 2) for axis in "xyz"])
        near = (asked.join(everywhere.select("*", *_cells("there", size)), [f"cell_{axis}" for axis in "xyz"])
                .where(F.col("key") != F.col("other")).select("key", F.struct(square.alias("square"), "other").alias("near"))
                .groupBy("key").agg(F.min("near").alias("near")).where(F.col("near.square") <= size * size))
        near = checkpoint(near.select("key", "near.other", "near.square"))
        found.append(near)
        waiting, size = checkpoint(waiting.join(near, "key", "left_anti")), size * WIDER
    distance = 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt("square") / 2))
    return reduce(DataFrame.unionByName, found).select(F.col("key").alias(key), F.col("other").alias(f"nearest_{key}"), distance.alias("distance_km"))
