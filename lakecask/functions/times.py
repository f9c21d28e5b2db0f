"""Arithmetic on zone-less timestamps that the session time zone doesn't touch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01 00:00:00 on its own clock."""
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def to_second_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with a fraction of a second dropped."""
    return F.substring(ts.cast("string"), 1, 19)
