"""Count tokens by document in flat token files that have no index.

Such a file is nothing but token ids, with an end-of-document id after each document. It is
read in blocks, wherever they start. A scan over the blocks' last separators then tells each
block where the document began that its first separator ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import ship_package
from .storage import stored

#: Ids that a task looks through at once.
BLOCK = 1 << 20


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def count_document_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u4") -> DataFrame:
    """One row for each document: ``file``, ``document`` (from 0), ``start``, ``n_tokens``, ``complete``.

    ``folder`` names the token files, each an array of ``dtype``. ``start`` is the position
    of the first id; ``n_tokens`` leaves the separator out, so an empty document has 0.
    Ids after the last separator are a document that isn't ``complete``. Empty files give no
    rows, and an id cut short at the end of a file is ignored.
    """
    ship_package(spark)
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("ids"))
    blocks = files.where("ids > 0").select("path", "ids", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("ids") - 1) / BLOCK))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_filesystem(row["path"])
                first = row["block"] * BLOCK
                with system.open_input_file(path) as f:
                    f.seek(first * width)
                    ids = np.frombuffer(f.read(width * min(BLOCK, row["ids"] - first)), dtype=dtype)
                ends = np.flatnonzero(ids == end_id) + first
                if first + len(ids) == row["ids"] and ids[-1] != end_id:
                    ends = np.append(ends, row["ids"])  # as if the last document were closed there
                yield pa.RecordBatch.from_pydict({
                    "file": [row["path"]], "ids": [row["ids"]], "block": [row["block"]], "ends": pa.array([ends.tolist()], pa.list_(pa.int64()))})

    spread = blocks.repartition(F.col("path"), F.col("block"))
    found = stored(spread.mapInArrow(scan, "file string, ids long, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun"))
    starts = F.concat(F.array("begun"), F.transform(F.slice("ends", F.lit(1), F.size("ends") - 1), lambda end: end + 1))
    documents = found.where(F.size("ends") > 0).join(carried, ["file", "block"]).select(
        "file", "ids", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "at"))
    return documents.select(
        "file", (F.col("documents") + F.col("i")).alias("document"), F.col("at.start").alias("start"),
        (F.col("at.end") - F.col("at.start")).alias("n_tokens"), (F.col("at.end") < F.col("ids")).alias("complete"))
