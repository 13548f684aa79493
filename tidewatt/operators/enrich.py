"""Attaching device and household attributes, and local reporting dates.

Both joins are left joins on the reported keys with null matching null;
a dimension key listed twice repeats the reading, exactly as a relational
join does. Neither dimension is forced into a broadcast: both grow with the
fleet, so Spark (with adaptive execution) picks broadcast or sort-merge from
their measured size. Callers that have readings stored can measure which
households are frequent and pass them; the readings of those are then spread
over many tasks, whatever Spark's settings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.instants import local_date

DEVICE_ATTRIBUTES = ["device_type", "register_unit", "status"]
HOUSEHOLD_ATTRIBUTES = ["region", "installation_date", "has_solar", "has_battery", "has_ev_charger"]


def enrich_devices(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join devices on ``device_id`` and ``household_id`` (null matches null)."""
    right = devices.select(
        F.col("device_id").cast("string").alias("_d_device_id"),
        F.col("household_id").alias("_d_household_id"),
        *[F.col(c) for c in DEVICE_ATTRIBUTES],
    )
    cond = (readings["device_id"] == right["_d_device_id"]) & readings["household_id"].eqNullSafe(
        right["_d_household_id"]
    )
    return readings.join(right, cond, "left").drop("_d_device_id", "_d_household_id")


FREQUENT_SHARE = 0.001
SPREAD_TASKS = 64


def frequent_households(readings: DataFrame, share: float = FREQUENT_SHARE) -> list[str | None]:
    """Households (or null) with at least ``share`` of all readings; never more than ``1 / share`` of them."""
    counts = readings.groupBy("household_id").agg(F.count(F.lit(1)).alias("_rows"))
    least = readings.agg(F.greatest(F.lit(1.0), F.count(F.lit(1)) * share)).scalar()
    return [row.household_id for row in counts.filter(F.col("_rows") >= least).collect()]


def _is_one_of(household: Column, frequent: list[str | None]) -> Column:
    known = F.coalesce(household.isin([h for h in frequent if h is not None]), F.lit(False))
    return known | household.isNull() if None in frequent else known


def enrich_households(readings: DataFrame, households: DataFrame, frequent: list[str | None] | None = None) -> DataFrame:
    """Left join households on ``household_id`` (null matches null).

    Readings of ``frequent`` households are dealt over ``SPREAD_TASKS`` parts, each of which has its own copy of the
    household's row.
    """
    right = households.select(
        F.col("household_id").alias("_h_household_id"), *[F.col(c) for c in HOUSEHOLD_ATTRIBUTES]
    )
    if frequent:
        part = F.pmod(F.xxhash64("reading_id", "device_id", "interval_start_utc"), F.lit(SPREAD_TASKS)).cast("int")
        readings = readings.withColumn("_part", F.when(_is_one_of(F.col("household_id"), frequent), part).otherwise(0))
        every = F.sequence(F.lit(0), F.lit(SPREAD_TASKS - 1))
        copies = F.when(_is_one_of(F.col("_h_household_id"), frequent), every).otherwise(F.array(F.lit(0)))
        right = right.withColumn("_h_part", F.explode(copies))
        same = readings["household_id"].eqNullSafe(right["_h_household_id"]) & (readings["_part"] == right["_h_part"])
        return readings.join(right, same, "left").drop("_h_household_id", "_part", "_h_part")
    cond = readings["household_id"].eqNullSafe(right["_h_household_id"])
    return readings.join(right, cond, "left").drop("_h_household_id")


def add_report_date(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """``report_date``: the calendar date of the interval start in ``zone``.

    The date comes from the start only, so an interval is never split at
    midnight; a null start gives a null date.
    """
    return readings.withColumn("report_date", local_date("interval_start_utc", zone))
