"""Near-duplicate texts: circulant MinHash proposes pairs, full shingle sets confirm them.

Texts with equal shingle sets are one class and are compared once. Within a bucket of
similar classes each is first compared with the bucket's least member. That joins most of
a large group of copies without listing its pairs. What it leaves apart is then compared
with all of its bucket, in blocks, so that no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..runtime import bound_batches, ship_package
from .storage import stored

#: A pair with a similarity of 0.8 misses all bands about six times in 100,000.
BANDS, ROWS = 32, 6
#: Places that shingles are dealt to; the permutations are of this size.
PLACES = 1 << 20
#: Classes of one bucket that a task compares at once with as many others.
BLOCK = 512
#: Odd factors that mix several hashes into one.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and all shifts of the second: row p holds its values from p on."""
    random = np.random.default_rng(20)
    first, second = random.permutation(PLACES), random.permutation(PLACES).astype(np.int32)
    around = np.concatenate([second, second[:BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, English letters made small.

    A text with fewer words has its whole sequence as the only shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)] if found else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    run = np.zeros(len(found) - words + 1, dtype=np.uint64)
    for i in range(words):
        run = (run ^ (run >> np.uint64(29))) * MIX[0] + hashes[i:len(run) + i] * MIX[1]
    return np.unique(run)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One number for each band of a set's MinHash signature.

    Coordinate k is the least value, over the set, of the second permutation shifted by k
    at the place that the first permutation gives a shingle.
    """
    first, shifted = permutations()
    places = first[(hashes * MIX[2]) >> np.uint64(44)]
    least = np.full(BANDS * ROWS, PLACES, dtype=np.int32)
    for at in range(0, len(places), 256):
        np.minimum(least, shifted[places[at:at + 256]].min(axis=0), out=least)
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = (rows * MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * MIX[3]
    return ((keys ^ (keys >> np.uint64(31))) * MIX[4]).view(np.int64)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(key, version, fingerprint of the shingle set, its size, band keys) for each row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch["text"]]
            prints = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch["key"], batch["version"], pa.array(prints, pa.binary()), pa.array(map(len, sets), pa.int64()),
                pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["key", "version", "fingerprint", "size", "bands"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"key {kind}, version long, fingerprint binary, size long, bands array<long>")


def _likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be in ``wanted`` (one column), found without moving a row.

    The wanted values set bits in maps of 4 KB. There are at most ``PLACES / 256`` maps, so
    they can be broadcast whatever the number of values.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(128 * PLACES)) + 1
    maps = wanted.select(place(wanted.columns[0]).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bit = F.bitmap_bit_position(place(column)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(maps), F.bitmap_bucket_number(place(column)) == F.col("map")).where(is_set).select(rows.columns)


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) for the classes in ``wanted``, made again from a text of each (``key`` and ``version``)."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    texts = _likely(docs, "key", wanted.select("key")).join(wanted, ["key", "version"]).select("node", "text")
    return texts.mapInArrow(make, "node long, shingles binary").dropDuplicates(["node"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(x.as_py(), dtype=np.uint64) for x in batch.column(i)] for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array([similar(x, y, percent) for x, y in zip(left, right)], pa.bool_()))

    side = lambda name, into: sets.select(F.col("node").alias(name), F.col("shingles").alias(into))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(
        confirm, f"a {kind}, b {kind}")


def _links_of_rest(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one bucket that the first comparison left in different components.

    In each bucket the classes outside its largest component are compared with all others.
    Both sides are dealt to blocks, so that a bucket of any size takes many bounded tasks.
    """
    named = members.join(labels.withColumnRenamed("component", "known"), "node", "left").select(
        "band", "node", F.coalesce("known", "node").alias("component"))
    parts = named.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n")).where(
        F.col("n") > F.col("largest.n"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("node"), blocks(n)).cast("int")
    others = F.col("n") - F.col("largest.n")
    every = named.join(mixed, "band").withColumn("rest", F.col("component") != F.col("largest.component"))
    split = every.select("band", "node", "component", F.lit(False).alias("rest"), own(F.col("n")).alias("j"),
                         F.explode(F.sequence(F.lit(0), blocks(others) - 1)).alias("i")).unionByName(
        every.where("rest").select("band", "node", "component", "rest", own(others).alias("i"),
                                   F.explode(F.sequence(F.lit(0), blocks(F.col("n")) - 1)).alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        nodes, component = table["node"].to_pylist(), table["component"].to_pylist()
        sets_ = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["shingles"]]
        rest = table["rest"].to_numpy()
        whole = np.flatnonzero(~rest)
        a, b = [], []
        if len(whole):
            sizes = np.array([len(sets_[i]) for i in whole])
            starts, everything = np.concatenate([[0], sizes.cumsum()[:-1]]), np.concatenate([sets_[i] for i in whole])
            names, ids = {}, None
            ids = np.array([names.setdefault(c, len(names)) for c in component])
            for x in np.flatnonzero(rest):
                mine = sets_[x]
                at = np.minimum(np.searchsorted(mine, everything), len(mine) - 1)
                both = np.add.reduceat((mine[at] == everything).astype(np.int64), starts)
                near = (100 * both >= percent * (len(mine) + sizes - both)) & (ids[whole] != ids[x])
                for other in np.unique(ids[whole][near]):
                    a.append(nodes[x])
                    b.append(nodes[whole[near][np.argmax(ids[whole][near] == other)]])
        return pa.table({"a": pa.array(a, table["node"].type), "b": pa.array(b, table["node"].type)})

    kind = members.schema["node"].dataType.simpleString()
    return split.join(sets, "node").groupBy("band", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def find_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row for each document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of ``words``-word shingles have at least ``percent``
    per cent of their union in common. ``component_id`` is the least key reachable by links,
    the document's own included; ``kept`` marks that document. Texts without words, null
    ones included, are linked with nothing. Different texts under one key are placed each
    by its own text, and at most one of a group is kept. Rows with a null key are
    linked with nothing, get no component and are kept.
    """
    return _placed(docs, text, key, words, percent).select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id", "kept")


def _version(text: str) -> Column:
    """What tells texts under one key apart."""
    return F.xxhash64(F.col(f"`{text}`").cast("string"))


def _placed(docs: DataFrame, text: str, key: str, words: int, percent: int) -> DataFrame:
    """(key, version, size, component_id, kept) for each row."""
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    source = docs.select(F.col(f"`{key}`").alias("key"), _version(text).alias("version"), F.col(f"`{text}`").alias("text"))
    sketches = stored(_sketches(source, words), "sketches")
    classes = stored(sketches.where("size > 0 and key is not null").groupBy("fingerprint").agg(
        F.min(F.struct("key", "version")).alias("first"), F.first("size").alias("size"), F.first("bands").alias("bands")).withColumn(
        "node", F.monotonically_increasing_id()), "classes")
    banded = classes.select("node", "size", "first.key", F.explode("bands").alias("band"))
    # Each bucket is first compared with its oldest text: copies are nearer to it than to each other.
    shared = stored(banded.groupBy("band").agg(F.min(F.struct("key", "node", "size")).alias("least"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "buckets")
    members = stored(_likely(banded.drop("key"), "band", shared.select("band")).join(shared, "band"), "members")

    wanted = classes.select("node", "first.key", "first.version").join(members.select("node").distinct(), "node")
    sets = stored(_sets(source, wanted, words), "shingles")
    pairs = members.where((F.col("node") != F.col("least.node"))
                          & (100 * F.least("size", "least.size") >= percent * F.greatest("size", "least.size"))).select(
        F.col("least.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "links")
    first = connected_components(links, "a", "b")
    more = stored(_links_of_rest(members.select("band", "node"), first, sets, percent), "more-links")
    components = connected_components(links.unionByName(more), "a", "b")

    linked = classes.select("node", "first").join(components, "node")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    found = components.join(least, "component").select("node", "least")
    placed = classes.select("fingerprint", "node", "first").join(found, "node", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("least"))
    joined = sketches.drop("bands").join(placed, "fingerprint", "left")
    alone = F.col("key").isNull() | F.col("least").isNull()
    return joined.select("key", "version", "size", F.when(alone, F.col("key")).otherwise(F.col("least.key")).alias("component_id"),
                         (alone | ((F.col("key") == F.col("least.key")) & (F.col("version") == F.col("least.version")))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the least key of each group of near duplicates, with all its columns.

    Rows equal in key and text are one document and leave one row. Different texts under
    one key are judged each on its own. Documents without a key stay unless such a row
    repeats them.
    """
    found = _placed(docs, text, key, words, percent)
    dropped = found.where(~F.col("kept")).select("key", "version").distinct()
    left = docs.join(dropped, (F.col(f"`{key}`") == dropped["key"]) & (_version(text) == dropped["version"]), "left_anti")
    return left.dropDuplicates([key, text])
