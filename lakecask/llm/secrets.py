"""Secrets in texts: plain patterns, and weak parts of a credential that confirm each other.

An opaque string, a user name or an address alone is no secret. Together, close to each
other, they are a working credential. Such weak parts are joined with the complementary
parts that lie in the same scope, and only linked ones are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import let, locate, running

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{32,}+"
IDENTITY = r"""(?i)(?<![a-z0-9])(?:user|username|user_id|login|account|client_id)["']?\x20?[:=]\x20?["']?[a-z0-9@._-]{3,}+"""
ENDPOINT = r"(?<![A-Za-z0-9])(?:https?|ftp|sftp|ssh|jdbc:[a-z]{2,12}|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9@:._/-]{4,}+"

#: Kinds in output order: pattern, what the text must contain, and the part each plays.
#: The first three are reported wherever they match, the rest only when linked.
KINDS = {
    "assign": (ASSIGN, None, "secret"),
    "access": (ACCESS, "AKIA", "identity"),
    "hex": (HEX, None, "secret"),
    "opaque": (OPAQUE, None, "secret"),
    "identity": (IDENTITY, None, "identity"),
    "endpoint": (ENDPOINT, "://", "endpoint"),
}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 6

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _search(text: Column, rank: int, kind: str) -> Column:
    pattern, needs, part = KINDS[kind]
    found = locate(text, pattern, F.contains(text, F.lit(needs)) if needs else None)
    if kind == "assign":
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        F.lit(part).alias("part"), F.lit(kind in BASE_KINDS).alias("strong")))


def _linked(parts: Column, scope: int) -> Column:
    """Strong parts, and weak ones with a complementary part at most ``scope`` away.

    ``parts`` is sorted by start. Of the parts before one, only the furthest end of each
    side counts, and of those after it the first start, so a running maximum in each
    direction finds all links, however many parts the text holds and however long they are.
    """
    def linked(ordered: Column, first: Callable[[Column], Column], last: Callable[[Column], Column]) -> Column:
        furthest = lambda secret: running(F.transform(ordered, lambda p: F.when((p["part"] == "secret") == secret, last(p))),
                                          F.greatest, F.lit(None).cast("int"))
        return let(furthest(True), lambda secrets: let(furthest(False), lambda others: F.transform(ordered, lambda p, i: F.coalesce(
            first(p) - F.get(F.when(p["part"] == "secret", others).otherwise(secrets), i) <= scope, F.lit(False)))))

    before = linked(parts, lambda p: p["start"], lambda p: p["end"])
    after = F.reverse(linked(F.reverse(parts), lambda p: -p["end"], lambda p: -p["start"]))
    return let(F.zip_with(before, after, lambda a, b: a | b), lambda near: F.filter(
        parts, lambda p, i: p["strong"] | F.get(near, i)))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", scope: int = 200) -> DataFrame:
    """Add a column of spans ``(kind, start, end)``, by start and then by kind as listed.

    Positions count code points, the end is exclusive. Assigned values, access key ids and
    long hexadecimal strings are always reported. An opaque string, a named identity or an
    endpoint is reported only if at most ``scope`` code points lie between it and a
    complementary part: a secret needs an identity or an endpoint, and each of those needs
    a secret. A null or empty text gives an empty array. Every row is kept, repeated ones
    too, and an existing column named ``into`` is replaced.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    every = F.concat(*[_search(source, rank, kind) for rank, kind in enumerate(KINDS)])
    spans = let(F.array_sort(every), lambda parts: F.transform(_linked(parts, scope), lambda p: F.struct(
        p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))))
    return docs.withColumn(into, spans.cast(SPANS))
