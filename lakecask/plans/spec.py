"""The frozen description of one dataset's layered tables."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

from pyspark.sql import types as T

from ..schema import API_FIELDS, PARTITION_COLUMNS, SILVER_SCHEMA


def table_key(dataset: str) -> str:
    """A dataset name made safe for catalog table names and folder names.

    A name that had to be changed gets a checksum, so that no two datasets share a key.
    """
    safe = re.sub(r"[^A-Za-z0-9_]", "_", dataset).lower()
    return safe if safe == dataset else f"{safe}_{zlib.crc32(dataset.encode()):08x}"


@dataclass(frozen=True)
class LayerSpec:
    """Where and how one dataset's bronze, silver, masked silver and gold tables live.

    ``root`` is a folder every executor can reach; each layer is a sub-folder.
    Catalog tables are ``<silver_db>.<name>_silver``, ``<silver_db>.<name>_silver_anom``
    and ``<gold_db>.<name>_gold``.
    """

    dataset: str
    root: str
    schema: T.StructType = SILVER_SCHEMA
    keys: tuple = ("id",)
    partitions: tuple = PARTITION_COLUMNS
    masked_columns: tuple = ("name", "phone")
    dims: tuple = ("brewery_type", "country", "state")
    silver_db: str = "layer_silver"
    gold_db: str = "layer_gold"
    fields: tuple = field(default=API_FIELDS)

    @property
    def name(self) -> str:
        return table_key(self.dataset)

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze"

    @property
    def pages_path(self) -> str:
        return f"{self.root}/bronze_pages"

    @property
    def bronze_quarantine_path(self) -> str:
        return f"{self.root}/bronze_quarantine"

    @property
    def pull_path(self) -> str:
        return f"{self.root}/bronze_pull"

    @property
    def failed_pages_path(self) -> str:
        return f"{self.root}/bronze_failed_pages"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    @property
    def masked_path(self) -> str:
        return f"{self.root}/silver_anom"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def duplicates_path(self) -> str:
        return f"{self.root}/duplicate_keys"

    @property
    def silver_version_path(self) -> str:
        return f"{self.root}/silver_version"

    @property
    def gate_path(self) -> str:
        return f"{self.root}/quality_gate"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/run_ledger"

    @property
    def run_state_path(self) -> str:
        return f"{self.root}/run_state"

    @property
    def failures_path(self) -> str:
        return f"{self.root}/failures"

    @property
    def silver_table(self) -> str:
        return f"{self.silver_db}.{self.name}_silver"

    @property
    def masked_table(self) -> str:
        return f"{self.silver_db}.{self.name}_silver_anom"

    @property
    def gold_table(self) -> str:
        return f"{self.gold_db}.{self.name}_gold"
