"""Unit and device validation of latest readings, and the missing-value fill.

Each function takes readings with at least the columns it touches and passes
the rest through, so steps can be used alone or chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.energy import is_missing, nan_to_null, to_kwh, unit_is_known

REASON_DUPLICATE = "duplicate reading_id"
REASON_UNKNOWN_UNIT = "unknown unit in telemetry"
REASON_UNKNOWN_DEVICE = "device_id not in devices.json"
REASON_INACTIVE_DEVICE = "device status is not active"
REASON_MISSING_VALUE = "value column is null"


def normalize_units(readings: DataFrame) -> DataFrame:
    """Add ``value_kwh``: Wh divided by 1000, any other unit passed unchanged."""
    if "unit" not in readings.columns:
        return readings.withColumn("value_kwh", F.col("value"))
    return readings.withColumn("value_kwh", to_kwh("value", "unit"))


def reject_unknown_units(readings: DataFrame) -> DataFrame:
    """Readings whose unit is neither Wh nor kWh, with the raw value as ``value_kwh``."""
    if "unit" not in readings.columns:
        return readings.limit(0).withColumn("value_kwh", F.col("value")).withColumn(
            "rejected_reason", F.lit(REASON_UNKNOWN_UNIT)
        )
    return (
        readings.filter(~unit_is_known("unit"))
        .withColumn("value_kwh", F.col("value"))
        .withColumn("rejected_reason", F.lit(REASON_UNKNOWN_UNIT))
    )


def keep_known_units(readings: DataFrame) -> DataFrame:
    if "unit" not in readings.columns:
        return normalize_units(readings)
    return normalize_units(readings.filter(unit_is_known("unit")))


def device_activity(devices: DataFrame) -> DataFrame:
    """One row per registered device id: its registry ``rows`` and whether any is active.

    Status must be exactly ``'active'``; ``'Active'``, ``' active'`` and null
    are not. Ids are compared as exact text.
    """
    return (
        devices.filter(F.col("device_id").isNotNull())
        .groupBy(F.col("device_id").cast("string").alias("device_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.bool_or(F.col("status") == F.lit("active")), F.lit(False)).alias("active"),
        )
    )


def known_device_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose device id is registered, each once."""
    lookup = device_activity(devices).select("device_id")
    return readings.join(lookup, "device_id", "left_semi").select(*readings.columns)


def reject_unknown_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose device id is not registered; a null id never is."""
    lookup = device_activity(devices).select("device_id")
    return readings.join(lookup, "device_id", "left_anti").select(*readings.columns).withColumn(
        "rejected_reason", F.lit(REASON_UNKNOWN_DEVICE)
    )


def active_device_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered-device readings whose device has at least one active registry row."""
    active = device_activity(devices).filter("active").select("device_id")
    return readings.join(active, "device_id", "left_semi").select(*readings.columns)


def reject_inactive_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered-device readings whose device has no active registry row."""
    inactive = device_activity(devices).filter(~F.col("active")).select("device_id")
    return readings.join(inactive, "device_id", "left_semi").select(*readings.columns).withColumn(
        "rejected_reason", F.lit(REASON_INACTIVE_DEVICE)
    )


def audit_missing_values(readings: DataFrame) -> DataFrame:
    """Copy of the readings whose value is null or NaN, before the fill."""
    return (
        readings.filter(is_missing("value"))
        .withColumn("value", F.lit(None).cast("double"))
        .withColumn("value_kwh", F.lit(None).cast("double"))
        .withColumn("rejected_reason", F.lit(REASON_MISSING_VALUE))
    )


def fill_missing_values(readings: DataFrame) -> DataFrame:
    """Null or NaN ``value`` (and ``value_kwh``) become 0.0; the row is kept."""
    missing = is_missing("value")
    out = readings.withColumn("value", F.when(missing, F.lit(0.0)).otherwise(F.col("value")))
    if "value_kwh" in readings.columns:
        out = out.withColumn(
            "value_kwh",
            F.when(missing, F.lit(0.0)).otherwise(F.coalesce(nan_to_null("value_kwh"), F.lit(0.0))),
        )
    return out
