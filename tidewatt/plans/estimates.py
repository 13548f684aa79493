"""What readings suggest beyond what was measured: energy of missing half-hours, and savings by a battery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import exact_sum
from tidewatt.functions.instants import local_date, local_wall_clock
from tidewatt.operators import validation as V
from tidewatt.plans.quality import missing_intervals


def _time_of_day(instant: str, zone: str) -> Column:
    """Seconds since local midnight by the clock on the wall."""
    clock = local_wall_clock(instant, zone)
    return F.hour(clock) * 3600 + F.minute(clock) * 60 + F.extract(F.lit("SECOND"), clock)


def missing_energy(readings: DataFrame, max_kwh: float = 50.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Estimated energy of each half-hour that is missing between a device's first and last reading.

    The estimate for a metric is its mean over the starts at which the device reported anything at that local time of
    day, so metrics that take turns get a share each. Values below zero or above ``max_kwh`` are left out. A
    half-hour without readings to go by has one row with null metric and estimate.
    """
    half_hours = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("missing_slots") - 1),
        lambda i: F.timestamp_micros(F.unix_micros("gap_start") + i * F.lit(1_800_000_000)),
    )
    missing = (
        missing_intervals(readings)
        .filter("missing_slots > 0")
        .select("device_id", F.explode(half_hours).alias("interval_start_utc"))
        .withColumn("time", _time_of_day("interval_start_utc", zone))
    )
    usable = readings.filter(F.col("interval_start_utc").isNotNull() & F.col("value_kwh").between(0.0, float(max_kwh)))
    usable = usable.withColumn("time", _time_of_day("interval_start_utc", zone))
    starts = usable.groupBy("device_id", "time").agg(F.count_distinct("interval_start_utc").alias("starts"))
    by_metric = usable.groupBy("device_id", "time", "metric").agg(exact_sum("value_kwh").alias("kwh"))
    usual = by_metric.join(starts, ["device_id", "time"])
    return missing.join(usual, ["device_id", "time"], "left").select(
        "device_id", "interval_start_utc", local_date("interval_start_utc", zone).alias("local_date"),
        "metric", (F.col("kwh") / F.col("starts")).alias("estimated_kwh"),
    )


def battery_savings(readings: DataFrame, capacity_kwh: float = 10.0) -> DataFrame:
    """Each household's grid import and export, and what would be left of them with a further battery.

    Imports and exports are netted for each start first. A household's nets then pass through the battery in order
    of time in one task; they are bounded by the half-hours covered, however many readings there are. The battery
    starts empty and loses nothing.
    """
    grid = V.fill_missing_values(readings).filter(
        F.col("household_id").isNotNull() & F.col("interval_start_utc").isNotNull() & F.col("metric").isin("grid_import", "grid_export")
    )
    signed = F.when(F.col("metric") == "grid_import", F.col("value_kwh")).otherwise(-F.col("value_kwh"))
    nets = grid.groupBy("household_id", "interval_start_utc").agg(exact_sum(signed).alias("net"))
    in_order = F.array_sort(F.collect_list(F.struct("interval_start_utc", "net")))

    def step(so_far: Column, at: Column) -> Column:
        stored, net = so_far["stored"], at["net"]
        # Drawn is positive when the battery gives energy, negative when it takes some.
        drawn = F.greatest(F.least(net, stored), stored - F.lit(float(capacity_kwh)))
        left = net - drawn
        return F.struct(
            (stored - drawn).alias("stored"),
            (so_far["import_left"] + F.greatest(left, F.lit(0.0))).alias("import_left"),
            (so_far["export_left"] + F.greatest(-left, F.lit(0.0))).alias("export_left"),
        )

    empty = F.struct(*[F.lit(0.0).alias(name) for name in ("stored", "import_left", "export_left")])
    net = F.col("net")
    replayed = nets.groupBy("household_id").agg(
        exact_sum(F.greatest(net, F.lit(0.0))).alias("import_kwh"),
        exact_sum(F.greatest(-net, F.lit(0.0))).alias("export_kwh"),
        F.aggregate(in_order, empty, step).alias("end"),
    )
    columns = {"import_kwh": "import_kwh", "export_kwh": "export_kwh", "import_left_kwh": "end.import_left",
               "export_left_kwh": "end.export_left", "stored_kwh": "end.stored"}
    return replayed.select("household_id", *[F.round(source, 3).alias(name) for name, source in columns.items()])
