"""Pack tokenized documents into sequences of one length with little padding.

Documents are cut into pieces of at most a sequence. Only the histogram of piece lengths,
which has a row for each length whatever the corpus holds, decides how lengths combine.
Pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import bound_batches, join_small, ship_package
from . import token_ids
from .storage import stored

PLACES = "length int, from_rank long, to_rank long, first_sequence long, offset int"


def cut_into_pieces(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id",
                    size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize each text, end it with ``end_id`` and cut it into pieces of up to ``size`` ids.

    One row for each piece: the document's ``key``, ``start`` (ids before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit numbers), and the
    ``task`` that made it with its rank there among pieces of that length.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, task, seen = token_ids.load(vocabulary), TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            rows, pieces, starts, totals, ranks = [], [], [], [], []
            lists = texts.lists(batch.column(1).fill_null(""))
            tokens, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for i, (first, last) in enumerate(zip(ends, ends[1:])):
                ids = tokens[first:last].tobytes() + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at:at + 4 * size]
                    rows.append(i)
                    pieces.append(piece)
                    starts.append(at // 4)
                    totals.append(len(ids) // 4)
                    ranks.append(seen[len(piece) // 4])
                    seen[len(piece) // 4] += 1
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                pa.array([len(p) // 4 for p in pieces], pa.int32()), pa.array(totals, pa.int64()),
                pa.array(pieces, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(ranks, pa.int64()),
            ], ["key", "start", "length", "doc_tokens", "ids", "task", "rank"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(
        cut, f"key {kind}, start long, length int, doc_tokens long, ids binary, task int, rank long")


def combine_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first over a histogram of lengths.

    Lengths are placed longest first. Each goes to the packs that hold least so far if it
    fits there, and else opens new packs; packs with equal contents are kept as one
    pattern with a count. Returns rows ``(length, from_rank, to_rank, first_sequence,
    offset)``: the pieces of that length with those ranks go, one each, to consecutive
    sequences from ``first_sequence`` on, at ``offset``.
    """
    places, opened = [], 0
    patterns: list[tuple[int, int, int]] = []  # tokens held, first sequence, number of sequences
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            held, first, count = 0, opened, left
            if patterns and patterns[0][0] + length <= size:
                held, first, count = heapq.heappop(patterns)
                if count > left:
                    heapq.heappush(patterns, (held, first + left, count - left))
                    count = left
            else:
                opened += left
            places.append((length, rank, rank + count, first, held))
            heapq.heappush(patterns, (held + length, first, count))
            rank, left = rank + count, left - count
    return places


def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``task`` and ``rank``.

    Ranks within a task become ranks in the whole corpus by adding the pieces of equal
    length in earlier tasks. The histogram and the table of places are bounded by ``size``.
    As long as the numbers of those pieces are few, the pieces themselves stay where they are.
    """
    spark = pieces.sparkSession
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "task", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(combine_lengths(histogram, size), PLACES)
    ranked = join_small(pieces, counts.drop("n"), ["length", "task"], max_rows=200_000).withColumn(
        "at", F.col("rank") + F.col("before"))
    held = F.broadcast(places)
    return (ranked.join(held, (ranked["length"] == held["length"]) & (F.col("at") >= F.col("from_rank"))
                        & (F.col("at") < F.col("to_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("at") - F.col("from_rank"))
            .drop(held["length"]).drop("from_rank", "to_rank", "first_sequence", "at", "before", "task", "rank"))


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", size: int = 2048,
                   end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document with its place: ``sequence_id`` and ``offset``.

    Columns: ``key``, ``start``, ``length``, ``doc_tokens``, ``ids_crc32``, ``sequence_id``,
    ``offset`` and, unless ``with_ids`` is false, ``ids``. Each id of a document lies in
    exactly one piece, and the pieces of a sequence follow each other without a gap. A null
    or empty text has ``end_id`` alone. Rows that share a key are separate documents, and a
    null key is kept.
    """
    pieces = cut_into_pieces(docs, vocabulary, text, key, size, end_id).withColumn("ids_crc32", F.crc32("ids"))
    placed = place_pieces(stored(pieces if with_ids else pieces.drop("ids"), "pieces"), size)
    columns = ["start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else [])]
    return placed.select(F.col("key").alias(key), *columns)
