"""The layer jobs: bronze landing, silver, masked silver, quality gate and gold.

Each job is a function of a ``LayerSpec``: it reads the layer below, writes its
own table as partitioned Parquet replacing the previous one, declares the table
in the catalog, syncs the catalog's partitions with the written folders and
stamps the stage in the run ledger. A failure raises before the stamp.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_pages import explode_bodies
from ..operators import aggregate, masking, pages as page_ops, quality
from ..operators.conform import conform
from ..runtime import checkpoint
from ..schema import GOLD_SCHEMA, LANDED_API_COLUMNS
from ..sources import catalog, parquet, published, raw_json
from .ledger import report_failure, stamp
from .spec import LayerSpec


class StageFailed(RuntimeError):
    """A layer stage failed; the message carries the error text."""


def land_bronze(spark: SparkSession, spec: LayerSpec, records: DataFrame,
                run_ts: dt.datetime | None = None) -> None:
    """Land API records as the bronze snapshot (JSON Lines), replacing the previous one."""
    raw_json.land_raw(records, spec.bronze_path)
    stamp(spark, spec.ledger_path, spec.dataset, "bronze", run_ts)


def land_bronze_pages(spark: SparkSession, spec: LayerSpec, fetch_log: DataFrame) -> DataFrame:
    """Land the records of a pull's counted page bodies, one JSON record per line,
    replacing the previous landing; returns the landed records.

    The counted bodies are decoded once; bodies that are not valid JSON arrays are
    written, with page and fetch_id, to the bronze quarantine folder instead, so
    those pages can be fetched again.
    """
    parsed = checkpoint(page_ops.counted_elements(fetch_log))
    bad = parsed.where(F.col("body_kind") != "array").select("page", "fetch_id", "body_kind")
    bad.write.mode("overwrite").parquet(spec.bronze_quarantine_path)
    records = parsed.where(F.col("position").isNotNull()).select(
        "page", "position", F.when(F.col("is_object"), F.col("id")).alias("id"), "record")
    records.write.mode("overwrite").parquet(spec.pages_path)
    return spark.read.parquet(spec.pages_path)


class IncompletePull(StageFailed):
    """No attempt got every page of a pull whole; ``attempts`` tells how each one went."""

    def __init__(self, attempts: list[tuple], failed_pages: str):
        super().__init__(f"{attempts[-1][2]} pages failed in attempt {len(attempts)}; they are listed in {failed_pages}")
        self.attempts = attempts


def land_complete_pull(spark: SparkSession, spec: LayerSpec, fetch: Callable[[int], DataFrame], attempts: int = 3,
                       run_ts: dt.datetime | None = None) -> list[tuple]:
    """Land a pull only if every page arrives with status 200 and a JSON array.

    ``fetch(n)`` gives the answers of attempt n (page, fetch_id, http_status, body). After
    the first whole one its records replace the previous landing and the stage is stamped.
    Each failed attempt lists its failed pages with their status in ``failed_pages_path``.
    Returns (attempt, pages, failed_pages, outcome, records) for each attempt, or raises
    ``IncompletePull`` after the last failure, with the previous landing in place.
    """
    log = []
    for attempt in range(1, attempts + 1):
        parsed = checkpoint(explode_bodies(fetch(attempt), keep=("page", "fetch_id", "http_status"), with_fields=True))
        good = F.coalesce((F.col("http_status") == page_ops.OK_STATUS) & (F.col("body_kind") == "array"), F.lit(False))
        pages, failed, records = parsed.agg(
            F.count_distinct("page"), F.count_distinct(F.when(~good, F.col("page"))), F.count("position")).first()
        if not failed:
            published.replace_table(parsed.where(F.col("position").isNotNull()).select(
                "page", "position", F.when(F.col("is_object"), F.col("id")).alias("id"), "record"), spec.pull_path, [])
            stamp(spark, spec.ledger_path, spec.dataset, "bronze", run_ts)
            return [*log, (attempt, pages, 0, "succeeded", records)]
        log.append((attempt, pages, failed, "failed", 0))
        parsed.where(~good).select("page", "fetch_id", "http_status", "body_kind").distinct().withColumn(
            "attempt", F.lit(attempt)).write.mode("append").parquet(spec.failed_pages_path)
    raise IncompletePull(log, spec.failed_pages_path)


def read_bronze(spark: SparkSession, spec: LayerSpec) -> DataFrame:
    """The bronze snapshot read with the declared all-text schema (no inference scan)."""
    return raw_json.read_raw(spark, spec.bronze_path, spec.schema, corrupt_column=None)


def _publish(spark: SparkSession, df: DataFrame, path: str, table: str, schema, by) -> None:
    parquet.write_partitioned(df, path, by)
    catalog.register_table(spark, table, schema, path, by)
    catalog.sync_partitions(spark, table)


def silver_version(spark: SparkSession, spec: LayerSpec) -> str | None:
    """The name of what the silver table holds now; None while it is written or before it was."""
    row = published.read_published(spark, spec.silver_version_path, T.StructType().add("version", "string")).first()
    return row["version"] if row else None


def _name_silver_version(spark: SparkSession, spec: LayerSpec, version: str | None) -> None:
    published.replace_table(spark.createDataFrame([(version,)], "version string").coalesce(1), spec.silver_version_path, [])


def build_silver(spark: SparkSession, spec: LayerSpec, run_ts: dt.datetime | None = None,
                 bronze: DataFrame | None = None) -> DataFrame:
    """Bronze to the silver table: declared schema, no cleaning, partitioned by country, state.

    ``bronze`` defaults to the landed bronze snapshot of ``spec``.
    """
    bronze = bronze if bronze is not None else read_bronze(spark, spec)
    silver = conform(bronze, spec.schema)
    _name_silver_version(spark, spec, None)
    _publish(spark, silver, spec.silver_path, spec.silver_table, spec.schema, spec.partitions)
    _name_silver_version(spark, spec, uuid.uuid4().hex)
    stamp(spark, spec.ledger_path, spec.dataset, "silver", run_ts)
    return spark.table(spec.silver_table)


def build_masked(spark: SparkSession, spec: LayerSpec, run_ts: dt.datetime | None = None,
                 bronze: DataFrame | None = None) -> DataFrame:
    """Bronze to the pseudonymised silver table: as silver, with the masked columns digested."""
    bronze = bronze if bronze is not None else read_bronze(spark, spec)
    masked = masking.mask_columns(conform(bronze, spec.schema), spec.masked_columns)
    _publish(spark, masked, spec.masked_path, spec.masked_table, spec.schema, spec.partitions)
    stamp(spark, spec.ledger_path, spec.dataset, "silver_anom", run_ts)
    return spark.table(spec.masked_table)


def gate_report(silver: DataFrame, keys) -> DataFrame:
    """The three silver checks (duplicate keys, null keys, row count) from one scan."""
    return quality.quality_report(silver.select(*keys), keys).select("check", "order", "observed", "passed")


@dataclass(frozen=True)
class GatePassed:
    """Proof that the silver checks passed for one version of a table; ``enforce_gate`` gives it."""

    silver_table: str
    silver_version: str | None
    checks: tuple


GATE_SCHEMA = (T.StructType().add("silver_version", "string").add("check", "string").add("order", "integer")
               .add("observed", "long").add("passed", "boolean"))


def enforce_gate(spark: SparkSession, spec: LayerSpec, silver: DataFrame | None = None,
                 run_ts: dt.datetime | None = None) -> GatePassed:
    """Run the silver checks; raise naming the first failed check, else stamp dataquality.

    On a duplicate-key failure all duplicated keys are written to the spec's
    ``duplicates_path``, which the message names. The outcome is kept with the silver
    version it holds for, and a failure is also reported in ``failures_path``.
    """
    version = silver_version(spark, spec)
    silver = silver if silver is not None else spark.table(spec.silver_table)
    rows = gate_report(silver, list(spec.keys)).collect()
    failed = [r for r in sorted(rows, key=lambda r: r["order"]) if not r["passed"]]
    if failed and failed[0]["check"] == "duplicate_keys":
        quality.duplicate_keys(silver, list(spec.keys)).write.mode("overwrite").parquet(spec.duplicates_path)
    published.replace_table(spark.createDataFrame([(version, *r) for r in rows], GATE_SCHEMA).coalesce(1), spec.gate_path, [])
    try:
        quality.enforce(rows, spec.duplicates_path)
    except quality.QualityCheckFailed as e:
        report_failure(spark, spec.failures_path, spec.dataset, "dataquality", str(e), run_ts)
        raise
    stamp(spark, spec.ledger_path, spec.dataset, "dataquality", run_ts)
    return GatePassed(spec.silver_table, version, tuple(rows))


def last_gate(spark: SparkSession, spec: LayerSpec) -> DataFrame:
    """The checks of the last gate run, with the silver version they were made on."""
    return published.read_published(spark, spec.gate_path, GATE_SCHEMA)


def passed_gate(spark: SparkSession, spec: LayerSpec) -> GatePassed | None:
    """The proof of an earlier gate run, if that passed on what the silver table holds now."""
    version, rows = silver_version(spark, spec), last_gate(spark, spec).collect()
    if version and rows and all(r["passed"] and r["silver_version"] == version for r in rows):
        return GatePassed(spec.silver_table, version, tuple(rows))
    return None


def gold_counts(silver: DataFrame, spec: LayerSpec) -> DataFrame:
    """Gold rows: silver rows per brewery type, country and state, in gold column order."""
    return aggregate.count_by(silver, spec.dims).select(*[f.name for f in GOLD_SCHEMA.fields])


def build_gold(spark: SparkSession, spec: LayerSpec, gate: GatePassed | None,
               run_ts: dt.datetime | None = None) -> DataFrame:
    """Aggregate the unmasked silver table into gold and publish it, only after the gate passed on it."""
    if gate is None or gate.silver_table != spec.silver_table or gate.silver_version != silver_version(spark, spec):
        raise StageFailed(f"gold is published only after the quality gate passed for what {spec.silver_table} holds")
    gold = gold_counts(spark.table(spec.silver_table), spec)
    _publish(spark, gold, spec.gold_path, spec.gold_table, GOLD_SCHEMA, spec.partitions)
    stamp(spark, spec.ledger_path, spec.dataset, "gold", run_ts)
    return spark.table(spec.gold_table)


def publish_all(spark: SparkSession, spec: LayerSpec) -> None:
    """Silver, masked silver and gold written and published from the current bronze.

    Past a failed quality gate this raises, with both silver tables published but not gold.
    """
    silver = build_silver(spark, spec)
    build_masked(spark, spec)
    build_gold(spark, spec, enforce_gate(spark, spec, silver))


def bronze_from_pull(rows: DataFrame) -> DataFrame:
    """The API fields of landed rows, as the bronze snapshot holds them."""
    return rows.select(*LANDED_API_COLUMNS)


def place_counts(rows: DataFrame, by=("country", "state"), distinct_of: str | None = None) -> DataFrame:
    """Rows per place, or distinct values of ``distinct_of`` with null counted as one value."""
    counted = F.count(F.lit(1))
    if distinct_of:
        counted = F.count_distinct(F.col(distinct_of)) + F.max(F.col(distinct_of).isNull().cast("int"))
    return rows.groupBy(*by).agg(counted.cast("bigint").alias("rows"))


def partition_row_counts(spark: SparkSession, table: str, by=("country", "state"),
                         distinct_of: str | None = None) -> DataFrame:
    """``place_counts`` for each partition that the catalog lists, 0 for one without files."""
    listed = catalog.partition_values(spark, table, by)
    counts = place_counts(spark.table(table), by, distinct_of).select(
        "rows", *[F.col(c).alias(f"_{c}") for c in by])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return listed.join(counts, same, "left").select(*by, F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
