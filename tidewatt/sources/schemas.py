"""Declared schemas of the extracts and column orders of the outputs.

Readers always declare these schemas: no inference scan, and columns that a
batch happens not to contain (``is_correction`` on most days) are still there.
"""

from pyspark.sql import types as T

HOUSEHOLDS_CSV = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("installation_date", T.DateType()),
        T.StructField("has_solar", T.BooleanType()),
        T.StructField("has_battery", T.BooleanType()),
        T.StructField("has_ev_charger", T.BooleanType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("register_unit", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# One JSON Lines telemetry record as delivered: instants and value stay text so
# that offsets and quoted numbers are handled by our own parsing.
TELEMETRY_JSON = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("interval_start_utc", T.StringType()),
        T.StructField("interval_end_utc", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("is_correction", T.BooleanType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

# Typed telemetry, one row per delivered line, in output order.
TELEMETRY_COLUMNS = [
    "ingest_seq",
    "reading_id",
    "device_id",
    "household_id",
    "interval_start_utc",
    "interval_end_utc",
    "metric",
    "value",
    "unit",
    "ingested_at",
    "is_correction",
]

INSTANT_COLUMNS = ["interval_start_utc", "interval_end_utc", "ingested_at"]

_TYPES = {"ingest_seq": T.LongType(), "value": T.DoubleType(), "is_correction": T.BooleanType()}
TYPED_LINES = T.StructType([
    T.StructField(name, T.TimestampType() if name in INSTANT_COLUMNS else _TYPES.get(name, T.StringType()))
    for name in TELEMETRY_COLUMNS
])

# The curated interval dataset, in output order.
INTERVAL_COLUMNS = [
    "reading_id",
    "household_id",
    "device_id",
    "device_type",
    "status",
    "metric",
    "value",
    "value_kwh",
    "unit",
    "interval_start_utc",
    "interval_end_utc",
    "report_date",
    "region",
    "has_solar",
    "has_battery",
    "has_ev_charger",
    "ingested_at",
]

INTERVAL = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("value_kwh", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("interval_start_utc", T.TimestampType()),
        T.StructField("interval_end_utc", T.TimestampType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("has_solar", T.BooleanType()),
        T.StructField("has_battery", T.BooleanType()),
        T.StructField("has_ev_charger", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DAILY_SUMMARY_COLUMNS = [
    "household_id",
    "local_date",
    "total_consumption_kwh",
    "record_count",
    "unique_devices",
]

DAILY_SUMMARY = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("local_date", T.DateType()),
        T.StructField("total_consumption_kwh", T.DoubleType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("unique_devices", T.LongType()),
    ]
)

REJECT_COLUMNS = TELEMETRY_COLUMNS + [
    "value_kwh",
    "reject_kind",
    "rejected_reason",
    "rejected_at",
]

REJECTS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("reading_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("interval_start_utc", T.TimestampType()),
        T.StructField("interval_end_utc", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_correction", T.BooleanType()),
        T.StructField("value_kwh", T.DoubleType()),
        T.StructField("reject_kind", T.StringType()),
        T.StructField("rejected_reason", T.StringType()),
        T.StructField("rejected_at", T.TimestampType()),
    ]
)
