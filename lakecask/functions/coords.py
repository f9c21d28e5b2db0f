"""Parsing and classifying text coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_decimal(c) -> Column:
    """Text coordinate as a double after trimming spaces; null when not a plain decimal."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def coordinate_status(lat_text: Column, lon_text: Column, lat: Column, lon: Column,
                      place_known: Column, lat_min: Column, lat_max: Column,
                      lon_min: Column, lon_max: Column) -> Column:
    """First failing rule for a record's location, or 'ok'."""
    def blank(t):
        return t.isNull() | (F.trim(t) == "")

    return (
        F.when(blank(lat_text) | blank(lon_text), "missing")
        .when(lat.isNull() | lon.isNull(), "unparseable")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
        .when((lat == 0) & (lon == 0), "zero")
        .when(~place_known, "unknown_place")
        .when((lat < lat_min) | (lat > lat_max) | (lon < lon_min) | (lon > lon_max), "outside_state")
        .otherwise("ok")
    )
