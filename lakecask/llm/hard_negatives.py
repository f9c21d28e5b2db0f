"""Mine hard negatives: rows of other labels that score close to, but below, an anchor's positives.

Scores are exact inner products of whole numbers. Several candidates' components share one
wide number, each in a field that no sum can overflow. One multiplication for each
component of an anchor then advances the scores of all of them. Candidates stay in large
blocks, and the anchors, of which there are far fewer, visit each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ship_package
from .storage import stored

#: Candidates in a block, anchors that visit it together, and scores held at once.
BLOCK, VISITORS, SCORES_AT_ONCE = 1 << 16, 256, 1 << 21
#: Bits that a double holds exactly; wider fields are worked out with Python's own numbers.
EXACT_BITS = 53


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Whole doubles as integers, of Python's own kind where 64 bits might not hold them."""
    if not values.size or np.abs(values).max() < 2.0 ** 62:
        return values.astype(np.int64)
    return np.array([[int(x) for x in row] for row in values], dtype=object)


def packed(numbers: np.ndarray, low: int, width: int, fields: int, kind: type) -> np.ndarray:
    """Rows of ``numbers`` less ``low``, several to a row: row i holds i, i + n, i + 2n ... in fields of ``width`` bits."""
    rows = -(-len(numbers) // fields)
    wide = np.zeros((rows, numbers.shape[1]), dtype=kind)
    for field in range(fields):
        some = numbers[field * rows:(field + 1) * rows].astype(kind) - low
        wide[:len(some)] += some * 2 ** (width * field)
    return wide


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of whole-number rows, exact, some anchors at a time.

    Both sides are first made non-negative, which the sums of their components undo.
    """
    span = lambda x: (int(x.min()), int(x.max())) if x.size else (0, 0)
    (low_a, high_a), (low_c, high_c) = span(anchors), span(candidates)
    dimensions = anchors.shape[1]
    width = max(1, (dimensions * (high_a - low_a) * (high_c - low_c)).bit_length())
    small = max(width, *(abs(x).bit_length() * 2 + dimensions.bit_length() for x in (low_a, high_a, low_c, high_c))) <= EXACT_BITS
    fields, kind = (EXACT_BITS // width, np.float64) if small else (4, object)
    whole = np.int64 if small else object
    wide = packed(candidates, low_c, width, fields, kind).T
    sums_a, sums_c = anchors.astype(whole).sum(axis=1), candidates.astype(whole).sum(axis=1)
    step = max(1, SCORES_AT_ONCE // max(1, len(candidates)))
    for at in range(0, len(anchors), step):
        some = anchors[at:at + step].astype(kind) - low_a
        products = (some @ wide).astype(whole)
        scores = np.concatenate([products >> width * f & (1 << width) - 1 for f in range(fields)], axis=1)[:, :len(candidates)]
        # sum (a - x)(c - y) = sum ac - y sum a - x sum c + xy for each dimension
        yield scores + low_c * sums_a[at:at + step, None] + low_a * sums_c[None, :] - dimensions * low_a * low_c


def best(scores: np.ndarray, eligible: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest eligible scores, earlier ones first among equals."""
    at = np.flatnonzero(eligible)
    if len(at) > most:
        least = np.partition(scores[at], len(at) - most)[len(at) - most]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:most]


def _in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows in the order of their keys, ``size`` to a row; of repeated keys only the first is kept."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            lists = table["numbers"].combine_chunks()
            lengths, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(False)
            numbers = np.zeros((len(lengths), max(lengths)))
            numbers[np.arange(numbers.shape[1]) < lengths[:, None]] = np.floor(values)
            kind = "<i2" if numbers.size and np.abs(numbers).max() < 2 ** 15 else "<f8"
            return pa.RecordBatch.from_arrays([
                pa.array([table[c].to_pylist()], pa.list_(table[c].type)) for c in ("key", "label", "bounds")] + [
                pa.array([numbers.astype(kind).tobytes()], pa.binary()), pa.array([kind])], ["keys", "labels", "bounds", "numbers", "kind"])

        last, parts, held = None, [], 0
        for batch in batches:
            keys = batch["key"].to_pylist()
            new = [a != b for a, b in zip(keys, [last, *keys])]
            last, batch = keys[-1] if keys else last, batch.filter(pa.array(new, pa.bool_()))
            while len(batch):
                parts.append(batch[:size - held])
                held, batch = held + len(parts[-1]), batch[size - held:]
                if held == size:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    key, label = (rows.schema[c].dataType.simpleString() for c in ("key", "label"))
    return rows.repartitionByRange("key").sortWithinPartitions("key", "label", "numbers").mapInArrow(
        cut, f"keys array<{key}>, labels array<{label}>, bounds array<array<bigint>>, numbers binary, kind string")


def _visits(blocks: DataFrame, visitors: DataFrame, choose: Callable, most: int) -> DataFrame:
    """(anchor, place, other, score): the best rows of each block for each anchor.

    ``choose`` takes an anchor's scores, whether each row has its label, whether it is the
    anchor itself, and the anchor's bounds. It yields a place and the rows eligible for it.
    """
    key = blocks.schema["keys"].dataType.elementType.simpleString()
    last = F.lit(blocks.count() - 1)
    columns = ["block", "visitor", "keys", "labels", "bounds", "numbers", "kind"]
    every = blocks.withColumn("visitor", F.lit(0)).select(columns).unionByName(
        visitors.withColumn("visitor", F.lit(1)).withColumn("block", F.explode(F.sequence(F.lit(0), last))).select(columns))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(row: dict) -> np.ndarray:
            return whole_numbers(np.frombuffer(row["numbers"], dtype=row["kind"]).reshape(len(row["keys"]), -1))

        names = keys = labels = candidates = None
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in ("visitor", "keys", "labels", "bounds", "numbers", "kind")}
                if not row["visitor"]:
                    names, keys, labels, candidates = row["keys"], np.array(row["keys"]), np.array(row["labels"]), matrix(row)
                    continue
                anchors = matrix(row)
                width = max(anchors.shape[1], candidates.shape[1])
                sides = [np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, candidates)]
                found, n = [], 0
                for scores in exact_scores(*sides):
                    for line in scores:
                        for place, eligible in choose(line, labels == row["labels"][n], keys == row["keys"][n], row["bounds"][n]):
                            found += [(row["keys"][n], place, names[j], max(min(int(line[j]), 2 ** 63 - 1), -2 ** 63))
                                      for j in best(line, eligible, most)]
                        n += 1
                of_keys = batch.schema.field("keys").type.value_type
                columns = zip(*found) if found else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (of_keys, pa.int32(), of_keys, pa.int64()))],
                                                 ["anchor", "place", "other", "score"])

    return every.repartition("block").sortWithinPartitions("block", "visitor").mapInArrow(
        visit, f"anchor {key}, place int, other {key}, score long")


def _first(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and place, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components count as whole numbers, ``scale`` times their value rounded down, and a score
    is the inner product with the anchor. Higher scores come first, and of equal ones the
    smaller key. ``anchors`` tells the rows to search for; every row is searched. An
    anchor's positives are the first other rows of its label. Each positive gets the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` per cent of it.

    Rows with a null key, label or vector, or a null or infinite component (before or after
    scaling), take no part. Shorter vectors count as padded with zeros. Of rows with one
    key, the one with the least label and vector is used. Scores beyond 64 bits are
    compared exactly and given as the nearest number that fits.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") * float(scale))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("numbers").isNotNull() & ~F.exists("numbers", bad)
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"), whole.alias("numbers"),
                          F.coalesce(anchors, F.lit(False)).alias("is_anchor")).where(usable)
    no_bounds = F.array().cast("array<bigint>").alias("bounds")
    blocks = stored(_in_blocks(rows.select("key", "label", no_bounds, "numbers"), BLOCK).withColumn("at", F.monotonically_increasing_id()), "blocks")
    places = blocks.select("at").withColumn("block", F.row_number().over(Window.orderBy("at")) - 1)  # a row for each block
    blocks = blocks.join(places, "at").drop("at")
    asked = rows.where("is_anchor").select("key", "label", "numbers")

    def same_label(scores, same, itself, bounds):
        yield 0, same & ~itself

    def between(scores, same, itself, bounds):
        for place, positive in enumerate(bounds):
            yield place, ~same & (100 * scores >= low * positive) & (100 * scores <= high * positive)

    visitors = _in_blocks(asked.select("key", "label", no_bounds, "numbers"), VISITORS)
    best_same = stored(_first(_visits(blocks, visitors, same_label, positives), positives).select(
        F.col("anchor").alias("key"), (F.col("rank") - 1).alias("place"), "other", "score"), "positives")
    bounds = best_same.groupBy("key").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("bounds"))
    visitors = _in_blocks(asked.join(bounds, "key").select("key", "label", "bounds", "numbers"), VISITORS)
    found = _first(_visits(blocks, visitors, between, negatives), negatives)
    named = best_same.select(F.col("key").alias("anchor"), "place", F.col("other").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
