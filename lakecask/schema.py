"""Declared schemas, column orders and stage order shared by all layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen API fields in the declared silver table order: data columns first,
# then the two partition columns.
API_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "longitude", "latitude", "phone",
    "website_url", "street", "country", "state",
)
PARTITION_COLUMNS = ("country", "state")
DATA_FIELDS = tuple(c for c in API_FIELDS if c not in PARTITION_COLUMNS)

# Column order of a landed listings row (the API fields as landed plus two
# landing columns). Tie-breaks "by the other columns in table order" use it.
LANDED_COLUMNS = (
    "id", "snapshot_date", "landed_at", "name", "brewery_type", "address_1",
    "address_2", "address_3", "city", "state_province", "postal_code", "country",
    "longitude", "latitude", "phone", "website_url", "state", "street",
)
LANDED_API_COLUMNS = tuple(c for c in LANDED_COLUMNS if c not in ("snapshot_date", "landed_at"))

# Columns that an upsert in the correction feed replaces.
CHANGE_FIELDS = (
    "name", "brewery_type", "address_1", "city", "state_province", "postal_code",
    "country", "longitude", "latitude", "phone", "website_url", "state",
)

# Daily stages in run order; the run state stores one timestamp per stage.
STAGES = ("bronze", "silver", "silver_anom", "dataquality", "gold")
STATE_COLUMN_PREFIX = "health_check_"
RUN_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

SILVER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in API_FIELDS])

LANDED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "snapshot_date"
                      else T.TimestampNTZType() if c == "landed_at" else T.StringType(), True)
        for c in LANDED_COLUMNS
    ]
)

GOLD_SCHEMA = T.StructType([
    T.StructField("brewery_type", T.StringType(), True),
    T.StructField("aggregated", T.LongType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
])

RUN_STATE_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False)]
    + [T.StructField(STATE_COLUMN_PREFIX + s, T.StringType(), True) for s in STAGES]
)

# Long-form run ledger that this library appends to when a stage succeeds.
RUN_LEDGER_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("run_ts", T.TimestampNTZType(), False),
])
