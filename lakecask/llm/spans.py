"""Find where patterns match inside long texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,match:string>>"
#: Values that ``running`` combines at a time, and code points in a chunk of a text.
BLOCK, CHUNK = 128, 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for each row and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], first: Column) -> Column:
    """Each of ``values`` combined with all before it and with ``first``, which changes nothing.

    An array that grows by one value at a time is copied each time. So the values are
    combined in blocks, and then the blocks' results, which keeps such arrays short.
    """
    def scan(items: Column) -> Column:
        return F.aggregate(items, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.get(done, F.size(done) - 1), x))))

    def in_blocks(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                           lambda b: F.slice(scan(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))), F.lit(2), F.lit(BLOCK)))

    def joined(inside: Column) -> Column:
        return let(scan(F.transform(inside, lambda x: F.get(x, F.size(x) - 1))), lambda before: F.flatten(F.transform(
            inside, lambda x, b: F.transform(x, lambda v: combine(F.get(before, b), v)))))

    return let(values, lambda values: F.when(F.size(values) > 0, let(in_blocks(values), joined)).otherwise(values))


def in_chunks(text: Column) -> Column:
    """The text in chunks of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def cut(chunks: Column, start: Column, end: Column) -> Column:
    """The text between two positions, without counting from the text's beginning."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    some = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.when(end > start, F.substring(some, start - first * CHUNK + 1, end - start)).otherwise("")


def locate(text: Column, pattern: str, when: Column | None = None) -> Column:
    """All non-overlapping matches of ``pattern``, leftmost first, with their positions.

    Positions count code points, the end is exclusive. ``pattern`` must not match an empty string.
    ``when`` is a cheap test that skips texts which cannot match. Splitting the text at
    the pattern gives the gaps, and the running length of gaps and matches gives the
    positions.
    """
    def place(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.length(g) + F.length(m))
        return let(running(steps, lambda a, b: a + b, F.lit(0)), lambda ends: F.transform(
            found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"))))

    none = F.array().cast(MATCHES)
    every = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: place(found, gaps))).otherwise(none))
    return F.coalesce(every if when is None else F.when(when, every), none)


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
