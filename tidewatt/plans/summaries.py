"""Household and fleet roll-ups of the curated interval dataset.

Energy totals are exact decimal sums converted to the nearest double and then
rounded to 0.01 with halves to even (see ``functions.energy``), so they do not
depend on how Spark splits or combines partitions. Every grouped aggregate is
combined map-side before its shuffle, so the large multi-dwelling site that
holds a big share of the readings is reduced to one partial row per task
before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import energy_total, exact_sum, round_energy
from tidewatt.functions.instants import local_hour

METRICS = ["grid_import", "grid_export", "solar_generation", "battery_charge", "battery_discharge", "ev_charging"]

# Signs of each metric in true household consumption; EV charging is part of
# the household's load already and is reported but not added.
CONSUMPTION_SIGNS = {
    "grid_import": 1,
    "solar_generation": 1,
    "battery_discharge": 1,
    "grid_export": -1,
    "battery_charge": -1,
}


def _dated(intervals: DataFrame) -> DataFrame:
    return intervals.filter(F.col("household_id").isNotNull() & F.col("report_date").isNotNull()).withColumnRenamed(
        "report_date", "local_date"
    )


def daily_summary(intervals: DataFrame) -> DataFrame:
    """Energy, readings and distinct devices per household and local date."""
    return _dated(intervals).groupBy("household_id", "local_date").agg(
        energy_total("value_kwh").alias("total_consumption_kwh"),
        F.count("reading_id").alias("record_count"),
        F.count_distinct("device_id").alias("unique_devices"),
    )


def summary_coverage(summary: DataFrame) -> DataFrame:
    """One row: summary rows, distinct households, first and last local date."""
    return summary.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_distinct("household_id").alias("households"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )


def daily_energy_balance(intervals: DataFrame) -> DataFrame:
    """Per household-day: energy of each metric and true consumption."""
    metric = F.col("metric")
    sums = [
        F.coalesce(energy_total(F.when(metric == m, F.col("value_kwh"))), F.lit(0.0)).alias(f"{m}_kwh")
        for m in METRICS
    ]
    signed = None
    for m, sign in CONSUMPTION_SIGNS.items():
        term = F.col("value_kwh") if sign > 0 else -F.col("value_kwh")
        signed = F.when(metric == m, term) if signed is None else signed.when(metric == m, term)
    consumption = F.coalesce(round_energy(exact_sum(signed)), F.lit(0.0)).alias("consumption_kwh")
    return _dated(intervals).groupBy("household_id", "local_date").agg(*sums, consumption)


def daily_metric_totals(intervals: DataFrame) -> DataFrame:
    """Energy and readings per household, local date and metric (exact text)."""
    return _dated(intervals).groupBy("household_id", "local_date", "metric").agg(
        energy_total("value_kwh").alias("kwh"),
        F.count("reading_id").alias("readings"),
    )


def regional_daily_totals(intervals: DataFrame) -> DataFrame:
    """Energy, households and readings per region and local date."""
    dated = intervals.filter(F.col("report_date").isNotNull()).withColumnRenamed("report_date", "local_date")
    return dated.groupBy("region", "local_date").agg(
        F.count_distinct("household_id").alias("households"),
        F.count("reading_id").alias("readings"),
        energy_total("value_kwh").alias("total_kwh"),
    )


def device_type_daily_totals(intervals: DataFrame) -> DataFrame:
    """Distinct devices, readings and energy per device type and local date."""
    dated = intervals.filter(F.col("report_date").isNotNull()).withColumnRenamed("report_date", "local_date")
    return dated.groupBy("device_type", "local_date").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("readings"),
        energy_total("value_kwh").alias("kwh"),
    )


def household_period_summary(intervals: DataFrame) -> DataFrame:
    """Whole-period totals per household."""
    return _dated(intervals).groupBy("household_id").agg(
        F.count_distinct("local_date").alias("days"),
        energy_total("value_kwh").alias("total_kwh"),
        F.count("reading_id").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )


def top_households_daily(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` households with the largest total per local date.

    The rank filter lets Spark keep only the top ``k`` per date in each task
    before the shuffle, so a day is never gathered whole.
    """
    w = Window.partitionBy("local_date").orderBy(
        F.col("total_consumption_kwh").desc_nulls_last(), F.col("household_id").asc_nulls_last()
    )
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("local_date", F.col("rank").cast("long").alias("rank"), "household_id", "total_consumption_kwh")
    )


def hourly_load_profile(intervals: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Readings and mean energy per metric and local hour of day."""
    started = intervals.filter(F.col("interval_start_utc").isNotNull()).withColumn(
        "local_hour", local_hour("interval_start_utc", zone)
    )
    return started.groupBy("metric", "local_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        (exact_sum("value_kwh") / F.count("value_kwh")).alias("mean_kwh"),
    )


def peak_interval_per_household(intervals: DataFrame) -> DataFrame:
    """Each household's half-hour with the greatest grid import (ties to the earliest)."""
    per_interval = (
        intervals.filter(
            F.col("household_id").isNotNull()
            & F.col("interval_start_utc").isNotNull()
            & (F.col("metric") == F.lit("grid_import"))
        )
        .groupBy("household_id", "interval_start_utc")
        .agg(exact_sum("value_kwh").alias("peak_kwh"))
    )
    w = Window.partitionBy("household_id").orderBy(
        F.col("peak_kwh").desc_nulls_last(), F.col("interval_start_utc").asc()
    )
    return (
        per_interval.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("household_id", "interval_start_utc", "peak_kwh")
    )


def _hll_distinct(col: str, lg_k: int = 15):
    # Mergeable HyperLogLog sketch; small sets are held exactly as coupons.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_unique_devices_daily(intervals: DataFrame) -> DataFrame:
    """Sketch-estimated distinct devices per household and local date."""
    return _dated(intervals).groupBy("household_id", "local_date").agg(
        _hll_distinct("device_id").alias("approx_devices")
    )
