"""Near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the cells of a grid on their leading principal dimensions, with cells
as wide as two linked vectors can be apart. The sorted sequence is cut into blocks. Blocks
whose boxes are too far apart are never joined; the others are joined by halving both
sequences again and again, leaving out halves that are provably distant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..runtime import ship_package
from .spans import let
from .storage import stored

#: Principal dimensions that make up the grid.
DIMENSIONS = 4
#: Vectors in a block of the sorted sequence, and in the last halves that are compared whole.
BLOCK, LEAF = 1024, 64


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal axes of unit vectors, padded with zeros to ``width``, as columns."""
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("unit")))
    rows = vectors.select(array_to_vector(padded).alias("unit"))
    return PCA(k=min(DIMENSIONS, width), inputCol="unit", outputCol="place").fit(rows).pc.toArray()


def _blocks(classes: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """The sorted sequence, one row for each block with its box.

    A vector's place is its principal dimensions and the length of the part outside them:
    two vectors are at least as far apart as their places.
    """
    on_axis = lambda k: F.aggregate(F.zip_with("unit", F.slice(F.array(*map(F.lit, axes[:, k].tolist())), F.lit(1), F.size("unit")),
                                               lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
    outside = lambda p: F.sqrt(F.greatest(F.lit(0.0), 1 - F.aggregate(p, F.lit(0.0), lambda total, x: total + x * x)))
    places = let(F.array(*[on_axis(k) for k in range(axes.shape[1])]), lambda p: F.concat(p, F.array(outside(p))))
    cells = [F.floor(F.get("place", F.lit(k)) / cell).alias(f"c{k}") for k in range(axes.shape[1])]
    order = ["label", "width", *[f"c{k}" for k in range(axes.shape[1])], "node"]
    ordered = classes.withColumn("width", F.size("unit")).withColumn("place", places).select("*", *cells)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, width = batch["label"].to_numpy(False), batch["width"].to_numpy(False)
            ends = [0, *(np.flatnonzero((label[1:] != label[:-1]) | (width[1:] != width[:-1])) + 1), len(label)]
            for first, last in zip(ends, ends[1:]):
                for at in range(first, last, BLOCK):
                    part = batch.slice(at, min(BLOCK, last - at))
                    place = np.stack(part["place"].to_numpy(False))
                    yield pa.RecordBatch.from_arrays([
                        part["label"][:1], part["width"][:1], pa.array([place.min(0).tolist()]),
                        pa.array([place.max(0).tolist()]), pa.array([part["node"].to_pylist()], pa.list_(part["node"].type)),
                        pa.array([part["copies"].to_pylist()], pa.list_(pa.int64())), pa.array([place.tobytes()]),
                        pa.array([np.stack(part["unit"].to_numpy(False)).tobytes()])],
                        ["label", "width", "low", "high", "nodes", "copies", "places", "units"])

    kind = classes.schema
    return ordered.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "label", "width", "node", "copies", "place", "unit").mapInArrow(cut, (
            f"label {kind['label'].dataType.simpleString()}, width int, low array<double>, high array<double>, "
            f"nodes array<{kind['node'].dataType.simpleString()}>, "
            "copies array<bigint>, places binary, units binary"))


def near_pairs(units: list, places: list, cell: float, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of two sequences with a cosine of at least ``least``.

    ``same`` joins a sequence with itself and gives each pair once.
    """
    rows, columns = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    waiting = [(0, len(units[0]), 0, len(units[1]))]
    while waiting:
        a, b, c, d = waiting.pop()
        left, right = places[0][a:b], places[1][c:d]
        gap = np.maximum(0, np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0)))
        if (gap ** 2).sum() > cell ** 2:
            continue
        if b - a <= LEAF and d - c <= LEAF:
            i, j = np.nonzero(units[0][a:b] @ units[1][c:d].T >= least)
            rows.append(i + a)
            columns.append(j + c)
            continue
        halves = lambda x, y: [(x, (x + y) // 2), ((x + y) // 2, y)] if y - x > LEAF else [(x, y)]
        waiting += [(*r, *s) for r in halves(a, b) for s in halves(c, d) if not same or s[1] > r[0]]
    i, j = np.concatenate(rows), np.concatenate(columns)
    return (i[i < j], j[i < j]) if same else (i, j)


def least_reachable(nodes: list, i: np.ndarray, j: np.ndarray) -> list:
    """For each node the least one that the links ``(i, j)`` lead to."""
    order = sorted(range(len(nodes)), key=nodes.__getitem__)
    reach = np.empty(len(nodes), dtype=np.int64)
    reach[order] = np.arange(len(nodes))
    before = None
    while before is None or (before != reach).any():
        before = reach.copy()
        np.minimum.at(reach, i, before[j])
        np.minimum.at(reach, j, before[i])
        reach = reach[np.array(order, dtype=np.int64)[reach]]
    return [nodes[order[r]] for r in reach]


def _close_blocks(blocks: DataFrame, cell: float, dimensions: int) -> DataFrame:
    """Pairs of blocks, each once, whose boxes are near enough to hold a link.

    They meet in the cells of the grid that they reach into, so no block is held against
    all others. Of the cells that two blocks share, only the least one gives the pair.
    """
    def in_cells(name: str, margin: float) -> DataFrame:
        first = [F.floor((F.get("low", F.lit(k)) - margin) / cell).alias(f"f{k}") for k in range(dimensions)]
        found = blocks.select("label", "width", "block", "low", "high", *first)
        for k in range(dimensions):
            found = found.withColumn(f"c{k}", F.explode(F.sequence(f"f{k}", F.floor((F.get("high", F.lit(k)) + margin) / cell))))
        return found.alias(name)

    apart = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                       lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x * x) <= cell ** 2
    meet = (F.col("a.block") <= F.col("b.block")) & near
    for k in range(dimensions):
        meet &= (F.col(f"a.c{k}") == F.col(f"b.c{k}")) & (F.col(f"a.c{k}") == F.greatest(f"a.f{k}", f"b.f{k}"))
    return in_cells("a", 0.0).join(in_cells("b", cell), ["label", "width"]).where(meet).select(
        F.col("a.block").alias("a"), F.col("b.block").alias("b"))


def _links(blocks: DataFrame, cell: float, dimensions: int, least: float) -> DataFrame:
    """(node, links, component) for every linked class of each close pair of blocks.

    ``links`` counts the vectors of the other classes that it is linked with, ``component``
    is the least class it reaches within the two blocks. A dense group thus gives a row for
    each class, not for each pair.
    """
    kind = blocks.schema["nodes"].dataType.elementType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = row["left"], row["right"]
                units, places = ([np.frombuffer(x[part]).reshape(len(x["nodes"]), -1) for x in (a, b)]
                                 for part in ("units", "places"))
                same = row["a"] == row["b"]
                i, j = near_pairs(units, places, cell, least, same)
                nodes, copies = a["nodes"], a["copies"]
                if not same:
                    nodes, copies, j = nodes + b["nodes"], copies + b["copies"], j + len(nodes)
                copies = np.array(copies, dtype=np.float64)
                links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                reach, some = least_reachable(nodes, i, j), np.flatnonzero(links)
                of_nodes = batch.schema.field("left").type.field("nodes").type.value_type
                yield pa.RecordBatch.from_arrays([
                    pa.array([nodes[k] for k in some], of_nodes), pa.array(links[some].astype(np.int64)),
                    pa.array([reach[k] for k in some], of_nodes)], ["node", "links", "component"])

    part = F.struct("nodes", "copies", "places", "units")
    side = lambda name, into: blocks.select(F.col("block").alias(name), part.alias(into))
    return _close_blocks(blocks, cell, dimensions).join(side("a", "left"), "a").join(side("b", "right"), "b").mapInArrow(
        join, f"node {kind}, links long, component {kind}")


def find_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                      least_cosine: float = 0.93) -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, they have the same
    length, and their cosine in double precision is at least ``least_cosine``. Equal vectors
    are compared once and counted as often as they occur. ``component_id`` is the least key
    reachable by links, the vector's own included; ``kept`` marks that vector. Null, empty
    and zero vectors and those with null, infinite or undefined parts are linked with
    nothing, nor are rows with a null key, which are kept.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    largest = F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    divided = lambda v, by: let(by, lambda n: F.transform(v, lambda x: x / n))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", bad) & (largest > 0)
    classes = stored(
        rows.where(usable).groupBy("label", "vector").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("unit", let(divided(F.col("vector"), largest), lambda v: divided(v, length(v)))), "vectors")

    cell = math.sqrt(2 - 2 * least_cosine) * (1 + 1e-6)
    width, count = classes.agg(F.max(F.size("unit")), F.count(F.lit(1))).first()
    axes = principal_axes(classes, width) if count > 1 else np.eye(width or 1, 1)
    blocks = stored(_blocks(classes.drop("vector"), axes, cell).withColumn("block", F.monotonically_increasing_id()), "blocks")
    links = stored(_links(blocks, cell, axes.shape[1], least_cosine), "links")
    linked = links.groupBy("node").agg(F.sum("links").alias("links")).join(
        connected_components(links, "node", "component"), "node", "left")
    placed = classes.drop("unit").join(linked, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return rows.join(placed, ["label", "vector"], "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))
