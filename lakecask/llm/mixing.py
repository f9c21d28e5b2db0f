"""Mix sources to target weights: how many words of each document a training mix takes.

Each source gets a share of the mix by its weight, but never more than its documents hold a
few times over. Whole passes over a source come first. What is left of its target is filled
by Efraimidis-Spirakis sampling: exponential keys, scaled by each document's quality, put
the source in order, and a running sum of sizes tells where the target is reached. All of
it runs on built-in functions, and a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]++"


def letter_share(text: Column) -> Column:
    """A cheap measure of quality between 0.01 and 1: the share of letters among all that isn't white space."""
    plain = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]++", ""))
    other = F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]++", ""))
    return F.greatest(F.coalesce(1 - other / F.nullif(plain, F.lit(0)), F.lit(0.0)), F.lit(0.01))


def sums_before(rows: DataFrame, group: list[str], order: list[str], value: str, into: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``group`` that come earlier in ``order``.

    The rows are dealt to ranges of (group, order), so a large group is many ranges. Each
    is summed on its own, and the sums of earlier ranges are added.
    """
    placed = stored(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    ranges = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("_range", *group).agg(F.sum(value).alias("_sum")).select(
        "_range", *group, F.coalesce(F.sum("_sum").over(ranges), F.lit(0)).alias("_earlier"))
    return placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        earlier, ["_range", *group]).withColumn(into, F.col("_inside") + F.col("_earlier")).drop("_range", "_inside", "_earlier")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the sources take ``weights`` in turn, ordered by ``group``."""
    numbered = sums_before(sources.withColumn("_one", F.lit(1)), [], ["group"], "_one", "_at")
    return numbered.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("_at") % len(weights)).cast("int"))).drop("_one", "_at")


def reach_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target`` to stored sources with ``source_size`` and ``weight``.

    ``share`` of all sizes is dealt by weight. No target exceeds ``repeats`` times its
    source's size; what is cut off is dealt again among the others, until none is above.
    """
    most, full = repeats * F.col("source_size"), None
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    each = 0.0
    while True:
        over = F.col("weight") * each >= most
        n, held, free = sources.agg(F.count_if(over), F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not free:
            return sources.withColumn("target", F.least(most, F.col("weight") * each) if free else most)
        full, each = n, max(each, (share * total - (held or 0.0)) / free)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, repeats: float = 2.0, text: str = "text",
                key: str = "doc_id", source: str = "source", quality: Column | None = None) -> DataFrame:
    """One row for each document: ``key``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    A size is a number of words. The mix holds ``share`` times all sizes, dealt to the sources
    by ``weights``, which they take in turn in the order of their names (null last). ``taken``
    counts the document's words in the mix, repeats included: all of them in each whole
    pass, and the first words of the last document that fits only in part. A source's
    taken words add up to its target, rounded. ``quality`` (positive, by default
    ``letter_share``) makes a document more likely in the last pass.

    The draw depends on nothing but key, text and quality, so a rerun takes the same
    words. Null and empty texts have size 0 and are never taken. Repeated rows are
    documents of their own.
    """
    words = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`"), words), 11) + 0.5) / float(1 << 53)
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit("~"))  # null after every name
    rows = stored(docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), named.alias("group"),
        F.regexp_count(words, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(drawn) / (letter_share(words) if quality is None else quality)).alias("draw")), "sizes")
    sizes = stored(cycled_weights(rows.groupBy("group").agg(F.sum("size").alias("source_size")), weights), "sources")
    targets = reach_targets(sizes, share, repeats)

    placed = sums_before(rows, ["group"], ["draw", "key", "size"], "size", "before").join(targets, "group")
    wanted = F.round("target").cast("long")
    passes = F.coalesce(F.floor(wanted / F.nullif("source_size", F.lit(0))), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), wanted - passes * F.col("source_size") - F.col("before")))
    return placed.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                         (passes * F.col("size") + part).cast("long").alias("taken"))
