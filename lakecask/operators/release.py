"""Release counts of groups that are large enough, coarser ones for whatever is left."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def release_groups(rows: DataFrame, levels: Sequence[Sequence[str]], k: int) -> DataFrame:
    """``level`` (from 1), the columns of the first level, and ``listings``, the rows in each group.

    ``levels`` lists the columns of each level, finest first; each level's are among those of
    the one before. A group of ``k`` rows or more is released at the first level where its
    rows reach that number. The others go on to the next level together, and those left
    after the last one are withheld: their ``level`` is null. Columns that a level leaves
    out are null. Null is a value like any other.

    Only the first level counts rows. Every other adds up the counts that are left.
    """
    columns = list(levels[0])
    left, out = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("listings")), []
    for level, kept in enumerate(levels, start=1):
        if level > 1:
            left = left.groupBy(*kept).agg(F.sum("listings").alias("listings"))
        named = left.select(*[F.col(c) if c in kept else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns], "listings")
        out.append(named.where(F.col("listings") >= k).withColumn("level", F.lit(level)))
        if level == len(levels):
            out.append(named.where(F.col("listings") < k).withColumn("level", F.lit(None).cast("int")))
        left = left.where(F.col("listings") < k)
    return reduce(DataFrame.unionByName, out).select("level", *columns, "listings")
