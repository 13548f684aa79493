"""Data-quality and audit reports over the extracts and the curated data.

They answer the operational questions around a curation run: how much was
set aside and why, how late lines arrive, which series have gaps, which
registry rows are inconsistent, and which readings the rules could not keep.
Per-group work is done with map-side-combined aggregates; the few windows
(series gaps) are partitioned by device, whose series is bounded by the
span of time covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import unit_is_known
from tidewatt.functions.instants import (
    half_hours_in_local_day,
    local_date,
    micros_between,
    minutes_between,
)
from tidewatt.operators import validation as V
from tidewatt.operators.versions import flag_latest, seq_of_key, version_key
from tidewatt.sources.schemas import INTERVAL_COLUMNS

SECOND, HALF_HOUR, HOUR = 1_000_000, 1_800_000_000, 3_600_000_000  # in microseconds

# An asset: its flag in the household extract, its device type, and the metrics that its devices report.
ASSETS = {
    "solar": ("has_solar", "solar_inverter", ["solar_generation"]),
    "battery": ("has_battery", "battery", ["battery_charge", "battery_discharge"]),
    "ev_charger": ("has_ev_charger", "ev_charger", ["ev_charging"]),
}


def _sorted_distinct(col: str):
    return F.array_sort(F.collect_set(F.col(col)))


# -- rejects ---------------------------------------------------------------------------------


def reject_rate_by_day(classified: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Share of lines set aside per local date of the interval start (null date is a group)."""
    kind = F.col("reject_kind")
    by_day = classified.groupBy(local_date("interval_start_utc", zone).alias("report_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind.isNotNull()).alias("rejected"),
        F.count_if(F.col("was_missing")).alias("missing"),
    )
    return by_day.withColumn("reject_rate", F.col("rejected") / F.col("lines"))


def unknown_device_ids(unknown: DataFrame) -> DataFrame:
    """Distinct unregistered device ids (null is one row) with their rejected readings."""
    return unknown.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))


def inactive_device_counts(inactive: DataFrame, devices: DataFrame) -> DataFrame:
    """Rejected readings per inactive device, with the statuses the registry holds for it."""
    counts = inactive.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    statuses = devices.groupBy("device_id").agg(_sorted_distinct("status").alias("statuses"))
    return counts.join(statuses, "device_id", "left").select(
        "device_id", "readings", F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses")
    )


def value_outliers(filled: DataFrame, max_kwh: float = 50.0) -> DataFrame:
    """Kept readings with negative energy or more than ``max_kwh`` in one interval."""
    kwh = F.col("value_kwh")
    kind = F.when(kwh < 0, F.lit("negative")).when(kwh > F.lit(float(max_kwh)), F.lit("too_large"))
    return (
        filled.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("ingest_seq", "reading_id", "device_id", "metric", "value_kwh", "kind")
    )


def null_key_audit(intervals: DataFrame) -> DataFrame:
    """Curated rows left out of the daily summary for a null household or date."""
    return intervals.filter(F.col("household_id").isNull() | F.col("report_date").isNull()).select(
        *INTERVAL_COLUMNS,
        F.when(F.col("household_id").isNull(), F.lit("household")).otherwise(F.lit("date")).alias("cause"),
    )


def wrong_household_readings(active: DataFrame, devices: DataFrame) -> DataFrame:
    """Kept readings whose device is registered only under other households."""
    pairs = devices.select(
        F.col("device_id").alias("_d_device_id"), F.col("household_id").alias("_d_household_id")
    )
    cond = (active["device_id"] == pairs["_d_device_id"]) & active["household_id"].eqNullSafe(
        pairs["_d_household_id"]
    )
    unmatched = active.join(pairs, cond, "left_anti")
    registered = devices.groupBy("device_id").agg(_sorted_distinct("household_id").alias("registered_households"))
    return unmatched.join(registered, "device_id", "left").select(
        "ingest_seq", "reading_id", "device_id", "household_id", "registered_households"
    )


def readings_lost_to_invalid_latest(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose latest version is invalid although an older version would pass.

    One aggregate per reading: the best version overall and the best valid
    version; the reading is lost when the two differ.
    """
    active = V.device_activity(devices).filter("active").select(F.col("device_id").alias("_active_id"))
    lines = telemetry.join(active, telemetry["device_id"] == active["_active_id"], "left")
    valid = unit_is_known("unit") & F.col("_active_id").isNotNull()
    key = version_key()
    per_reading = lines.groupBy("reading_id").agg(
        F.max(key).alias("_best"), F.max(F.when(valid, key)).alias("_best_valid")
    )
    return per_reading.filter(
        F.col("_best_valid").isNotNull() & (F.col("_best_valid") < F.col("_best"))
    ).select(
        "reading_id",
        seq_of_key(F.col("_best")).alias("latest_ingest_seq"),
        seq_of_key(F.col("_best_valid")).alias("valid_ingest_seq"),
    )


def unit_mix_report(telemetry: DataFrame) -> DataFrame:
    """Lines and latest readings per raw unit text, and whether the unit is accepted."""
    return (
        flag_latest(telemetry)
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_latest")).alias("latest"))
        .withColumn("accepted", unit_is_known("unit"))
    )


def correction_summary_daily(telemetry: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Corrections per local date of the corrected interval, and how many won."""
    corrections = flag_latest(telemetry).filter(F.col("is_correction") == F.lit(True))
    return corrections.groupBy(local_date("interval_start_utc", zone).alias("report_date")).agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.col("is_latest")).alias("winning"),
        F.count_distinct("reading_id").alias("readings"),
    )


# -- delivery timing --------------------------------------------------------------------------


def _lag():
    return micros_between("interval_end_utc", "ingested_at")


def ingestion_lag_by_device(telemetry: DataFrame) -> DataFrame:
    """Mean and largest delay from interval end to ingestion per reporting device."""
    timed = telemetry.filter(
        F.col("device_id").isNotNull() & F.col("interval_end_utc").isNotNull() & F.col("ingested_at").isNotNull()
    ).withColumn("_lag", _lag())
    return timed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.avg("_lag") / F.lit(SECOND)).alias("mean_lag_seconds"),
        F.floor(F.max("_lag") / F.lit(SECOND)).cast("long").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") > HOUR).alias("late_lines"),
    )


def late_arrival_report(telemetry: DataFrame) -> DataFrame:
    """Lines per whole hour of delay between interval end and ingestion."""
    timed = telemetry.filter(F.col("interval_end_utc").isNotNull() & F.col("ingested_at").isNotNull())
    return timed.groupBy(F.floor(_lag() / F.lit(HOUR)).cast("long").alias("lag_hours")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_correction") == F.lit(True)).alias("corrections"),
        F.count_distinct("reading_id").alias("readings"),
    )


def approx_lag_quantiles(telemetry: DataFrame, zone: str = DEFAULT_ZONE, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per local date of the start.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    date's lines are never gathered in one place; each result is an actual lag
    whose rank is within ``1/accuracy`` of the lines from the exact rank.
    """
    timed = telemetry.filter(
        F.col("interval_start_utc").isNotNull()
        & F.col("interval_end_utc").isNotNull()
        & F.col("ingested_at").isNotNull()
    )
    q = F.percentile_approx(F.floor(_lag() / F.lit(SECOND)).cast("long"), [0.5, 0.9, 0.99], accuracy)
    return (
        timed.groupBy(local_date("interval_start_utc", zone).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "report_date",
            "lines",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p90_seconds"),
            F.col("_q")[2].cast("long").alias("p99_seconds"),
        )
    )


def approx_distinct_readings_daily(telemetry: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Lines and sketch-estimated distinct reading ids per local date (null date a group)."""
    return telemetry.groupBy(local_date("interval_start_utc", zone).alias("report_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("reading_id"), 15)).alias("approx_readings"),
    )


# -- intervals and series ---------------------------------------------------------------------


def interval_bounds_check(telemetry: DataFrame) -> DataFrame:
    """Lines whose interval lacks a bound or is not exactly thirty minutes long."""
    start, end = F.col("interval_start_utc"), F.col("interval_end_utc")
    bad = start.isNull() | end.isNull() | (micros_between(start, end) != F.lit(HALF_HOUR))
    return telemetry.filter(bad).select(
        "ingest_seq",
        "reading_id",
        "interval_start_utc",
        "interval_end_utc",
        minutes_between(start, end).alias("duration_minutes"),
    )


def missing_intervals(intervals: DataFrame) -> DataFrame:
    """Gaps in each device's half-hourly series between its first and last start."""
    starts = (
        intervals.filter(F.col("device_id").isNotNull() & F.col("interval_start_utc").isNotNull())
        .select("device_id", "interval_start_utc")
        .distinct()
    )
    w = Window.partitionBy("device_id").orderBy("interval_start_utc")
    paired = starts.withColumn("_prev", F.lag("interval_start_utc").over(w)).filter(F.col("_prev").isNotNull())
    gap = micros_between("_prev", "interval_start_utc")
    return paired.filter(gap > HALF_HOUR).select(
        "device_id",
        F.timestamp_add("MINUTE", F.lit(30), F.col("_prev")).alias("gap_start"),
        F.col("interval_start_utc").alias("gap_end"),
        F.floor(gap / F.lit(HALF_HOUR) - F.lit(1)).cast("long").alias("missing_slots"),
    )


def overlapping_readings(readings: DataFrame) -> DataFrame:
    """Pairs of readings of one device and metric whose intervals overlap, each pair once.

    An interval lies in one or two cells of a time grid whose cells are at least as long as itself: an hour, or 16,
    256 and so on. It is looked for there by all intervals that are no longer than such a cell, so neither long
    intervals nor devices with many readings are compared row by row. Pairs count in the cell where their overlap begins.
    """
    start, end = F.unix_micros("interval_start_utc"), F.unix_micros("interval_end_utc")
    rows = readings.select("ingest_seq", "device_id", "metric", start.alias("start"), end.alias("end")).filter("start < end")
    grids = range(8)  # the longest cells hold any two timestamps
    longer = [F.when(F.col("end") - F.col("start") > HOUR << 4 * grid, 1).otherwise(0) for grid in grids]
    rows = rows.withColumn("grid", sum(longer, F.lit(0)))

    def in_cells(rows: DataFrame, on: Column) -> DataFrame:
        """Each row once for every cell it touches on the grids ``on``."""
        placed = rows.withColumn("on", F.explode(on))
        cell = F.element_at(F.array(*[F.lit(HOUR << 4 * grid) for grid in grids]), F.col("on") + 1)
        first, last = (F.floor(at / cell) for at in (F.col("start"), F.col("end") - 1))
        return placed.withColumn("cell", F.explode(F.sequence(first, last)))

    def meetings(held: DataFrame, sought: DataFrame) -> DataFrame:
        held = in_cells(held, F.array("grid")).alias("a")
        pairs = held.join(sought.alias("b"), ["device_id", "metric", "on", "cell"])
        cell = F.element_at(F.array(*[F.lit(HOUR << 4 * grid) for grid in grids]), F.col("on") + 1)
        begins, ends = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
        once = (F.col("b.grid") < F.col("a.grid")) | (F.col("b.ingest_seq") < F.col("a.ingest_seq"))
        return pairs.filter((begins < ends) & (F.floor(begins / cell) == F.col("cell")) & once).select(
            F.least("a.ingest_seq", "b.ingest_seq").alias("first_ingest_seq"),
            F.greatest("a.ingest_seq", "b.ingest_seq").alias("second_ingest_seq"),
            "device_id", "metric", F.timestamp_micros(begins).alias("overlap_start"), F.timestamp_micros(ends).alias("overlap_end"),
        )

    short, long = rows.filter("grid = 0"), rows.filter("grid > 0")
    wider = F.sequence(F.greatest("grid", F.lit(1)), F.lit(grids[-1]))
    return meetings(short, in_cells(short, F.array("grid"))).unionByName(meetings(long, in_cells(rows, wider)))


def device_day_completeness(intervals: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Intervals reported per device and local day against the half-hours that day has."""
    dated = intervals.filter(F.col("device_id").isNotNull() & F.col("report_date").isNotNull())
    per_day = dated.groupBy("device_id", "report_date").agg(
        F.count_distinct("interval_start_utc").alias("intervals")
    )
    return per_day.withColumn("expected", half_hours_in_local_day("report_date", zone)).withColumn(
        "completeness", F.col("intervals") / F.col("expected")
    )


# -- registry consistency ---------------------------------------------------------------------


def orphan_devices(devices: DataFrame, households: DataFrame) -> DataFrame:
    """Registry rows whose household is null or not in the household extract."""
    listed = households.select("household_id").distinct()
    return devices.join(listed, "household_id", "left_anti").select(
        "device_id", "household_id", "device_type", "status"
    )


def households_without_readings(households: DataFrame, intervals: DataFrame) -> DataFrame:
    """Listed households with no curated row, and how often each is listed."""
    listed = households.groupBy("household_id").agg(F.count(F.lit(1)).alias("listings"))
    seen = intervals.filter(F.col("household_id").isNotNull()).select("household_id").distinct()
    return listed.join(seen, "household_id", "left_anti")


def silent_active_devices(devices: DataFrame, intervals: DataFrame) -> DataFrame:
    """Active registered devices that contributed no curated reading."""
    active = V.device_activity(devices).filter("active").select("device_id")
    seen = intervals.filter(F.col("device_id").isNotNull()).select("device_id").distinct()
    silent = active.join(seen, "device_id", "left_anti")
    homes = devices.groupBy("device_id").agg(_sorted_distinct("household_id").alias("households"))
    return silent.join(homes, "device_id", "left")


def duplicate_dimension_keys(households: DataFrame, devices: DataFrame) -> DataFrame:
    """Household and device ids listed more than once, with their count of distinct rows."""

    def repeated(df: DataFrame, source: str, key: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
            )
            .filter(F.col("rows") >= 2)
            .select(F.lit(source).alias("source"), "key_value", "rows", "distinct_rows")
        )

    return repeated(households, "households", "household_id").unionByName(repeated(devices, "devices", "device_id"))


def household_asset_conflicts(households: DataFrame, devices: DataFrame, intervals: DataFrame) -> DataFrame:
    """Listed households whose flag for an asset, registered devices and curated readings disagree.

    Each source states an asset of a household in a row of its own kind; one aggregate over all of them
    compares the three. Readings filed under another household than their device's (null status) don't count.
    """

    def known_by(column: Column, values: dict[str, list[str]]) -> Column:
        """The asset that a value stands for, null for none."""
        return F.coalesce(*[F.when(column.isin(names), F.lit(asset)) for asset, names in values.items()])

    flags = F.explode(F.array(*[
        F.struct(F.lit(asset).alias("asset"), F.coalesce(F.col(flag), F.lit(False)).alias("flagged"))
        for asset, (flag, _, _) in ASSETS.items()
    ]))
    no, yes = F.lit(False), F.lit(True)
    listed = households.select("household_id", flags.alias("_of")).select(
        "household_id", "_of.asset", yes.alias("_listed"), "_of.flagged", no.alias("registered"), no.alias("reported")
    )
    types = {asset: [kind] for asset, (_, kind, _) in ASSETS.items()}
    registered = devices.filter(F.col("status") == "active").select(
        "household_id", known_by(F.col("device_type"), types).alias("asset"), no.alias("_listed"), no.alias("flagged"),
        yes.alias("registered"), no.alias("reported"),
    )
    metrics = {asset: names for asset, (_, _, names) in ASSETS.items()}
    reported = intervals.filter(F.col("status").isNotNull()).select(
        "household_id", known_by(F.col("metric"), metrics).alias("asset"), no.alias("_listed"), no.alias("flagged"),
        no.alias("registered"), yes.alias("reported"),
    )
    statements = listed.unionByName(registered).unionByName(reported).filter(F.col("asset").isNotNull())
    compared = statements.groupBy("household_id", "asset").agg(
        *[F.bool_or(c).alias(c) for c in ("_listed", "flagged", "registered", "reported")]
    )
    agree = (F.col("flagged") == F.col("registered")) & (F.col("registered") == F.col("reported"))
    return compared.filter(F.col("_listed") & ~agree).drop("_listed")
