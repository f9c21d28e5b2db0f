"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job that writes intermediate tables or streaming progress puts them
    under this folder, so they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakecask/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none when it doesn't exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().getName() for f in found]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` reliably under the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = 1_000_000) -> DataFrame:
    """Join ``small`` to ``large``, broadcasting it only when its row count is proven small.

    The count runs as its own cheap job. Above ``max_rows`` the join falls back to
    a regular shuffle join, which AQE may still turn into a broadcast at run time.
    """
    rows = small.count()
    side = F.broadcast(small) if rows <= max_rows else small
    return large.join(side, on=on, how=how)


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand long texts to Python workers at most ``rows`` at a time, from now on in this session.

    With Spark's own bound of 10,000 rows each worker, and the buffers that feed it, grow to
    several times the size of so many texts and stay so large. A lower bound is left as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Functions run by ``mapInPandas`` and the API data source live in this package,
    so the workers must import it. Where the shared root is a mounted path, a zip
    of the package is written there once per application and distributed with
    ``SparkContext.addPyFile``. On a cluster whose shared root is an object store,
    install the package on the executors or pass it with ``--py-files`` instead.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = shared_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or not os.path.isabs(local_root):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(local_root.replace("///", "/"), "lakecask", "pyfiles", key)
    os.makedirs(target, exist_ok=True)
    zpath = os.path.join(target, "lakecask.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
