"""Named datasets and reports over a folder of extracts.

Each function takes a ``SparkSession`` and the folder holding the Parquet
extracts (``households``, ``devices``, ``telemetry`` and, where used,
``telemetry_updates`` and ``telemetry_lines``) and returns a lazy DataFrame.
Nothing is collected: the caller decides whether to write, count or show.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import ALL_ENERGY_UNITS
from tidewatt.functions.instants import local_date, minutes_between
from tidewatt.operators import validation as V
from tidewatt.operators import versions
from tidewatt.operators.enrich import enrich_devices, enrich_households
from tidewatt.plans import curation, estimates, monitoring, quality, summaries, summary_changes
from tidewatt.plans.stored_curation import TABLES, StoredCuration
from tidewatt.sources import sinks
from tidewatt.sources.schemas import INTERVAL
from tidewatt.sources.tables import read_table, read_telemetry


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_telemetry(spark, folder),
        read_table(spark, folder, "devices"),
        read_table(spark, folder, "households"),
    )


def as_of_instant(telemetry: DataFrame) -> Column:
    """The delivery's as-of instant (its latest ``ingested_at``), used as the run instant."""
    return telemetry.agg(F.max("ingested_at")).scalar()


def _known_unit_latest(telemetry: DataFrame) -> DataFrame:
    return V.keep_known_units(versions.latest_readings(telemetry))


# -- curation -------------------------------------------------------------------------------


def interval_dataset(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, households = _inputs(spark, folder)
    return curation.interval_dataset(telemetry, devices, households)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_summary(interval_dataset(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return curation.rejected_records(telemetry, devices, as_of_instant(telemetry))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, households = _inputs(spark, folder)
    return curation.quality_report(telemetry, devices, households)


def sorted_interval_export(spark: SparkSession, folder: str) -> DataFrame:
    return curation.sorted_interval_export(interval_dataset(spark, folder))


# -- versions -------------------------------------------------------------------------------


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return versions.latest_readings(read_telemetry(spark, folder))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return versions.duplicate_groups(read_telemetry(spark, folder))


def reject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return versions.reject_duplicates(read_telemetry(spark, folder))


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.reading_version_history(read_telemetry(spark, folder))


def superseded_version_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return versions.superseded_version_kinds(read_telemetry(spark, folder))


def tie_broken_readings(spark: SparkSession, folder: str) -> DataFrame:
    return versions.tie_broken_readings(read_telemetry(spark, folder))


# -- units and devices ----------------------------------------------------------------------


def normalize_units(spark: SparkSession, folder: str) -> DataFrame:
    return V.normalize_units(versions.latest_readings(read_telemetry(spark, folder)))


def reject_unknown_units(spark: SparkSession, folder: str) -> DataFrame:
    return V.reject_unknown_units(versions.latest_readings(read_telemetry(spark, folder)))


def known_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return V.known_device_readings(_known_unit_latest(telemetry), devices)


def reject_unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return V.reject_unknown_devices(_known_unit_latest(telemetry), devices)


def active_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return V.active_device_readings(_known_unit_latest(telemetry), devices)


def reject_inactive_devices(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return V.reject_inactive_devices(_known_unit_latest(telemetry), devices)


def device_activity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return V.device_activity(read_table(spark, folder, "devices"))


def audit_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return V.audit_missing_values(active_device_readings(spark, folder))


def fill_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    return V.fill_missing_values(active_device_readings(spark, folder))


def enrich_devices_query(spark: SparkSession, folder: str) -> DataFrame:
    devices = read_table(spark, folder, "devices")
    return enrich_devices(fill_missing_values(spark, folder), devices)


def enrich_households_query(spark: SparkSession, folder: str) -> DataFrame:
    households = read_table(spark, folder, "households")
    return enrich_households(enrich_devices_query(spark, folder), households)


def enriched_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, households = _inputs(spark, folder)
    return curation.enriched_telemetry(curation.latest_kept_lines(telemetry, devices), devices, households)


# -- instants and dates ---------------------------------------------------------------------


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    t = read_telemetry(spark, folder)
    return t.select(
        "ingest_seq",
        "interval_start_utc",
        "interval_end_utc",
        "ingested_at",
        minutes_between("interval_start_utc", "interval_end_utc").alias("duration_minutes"),
    )


def local_report_date(spark: SparkSession, folder: str) -> DataFrame:
    t = read_telemetry(spark, folder)
    return t.select("ingest_seq", "interval_start_utc", local_date("interval_start_utc", DEFAULT_ZONE).alias("report_date"))


# -- summaries ------------------------------------------------------------------------------


def summary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summary_coverage(daily_summary(spark, folder))


def daily_summary_in_zone(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    telemetry, devices, households = _inputs(spark, folder)
    return summaries.daily_summary(curation.interval_dataset(telemetry, devices, households, zone))


def daily_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_energy_balance(interval_dataset(spark, folder))


def daily_metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_metric_totals(interval_dataset(spark, folder))


def regional_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.regional_daily_totals(interval_dataset(spark, folder))


def device_type_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.device_type_daily_totals(interval_dataset(spark, folder))


def household_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.household_period_summary(interval_dataset(spark, folder))


def top_households_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return summaries.top_households_daily(daily_summary(spark, folder), k)


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hourly_load_profile(interval_dataset(spark, folder))


def peak_interval_per_household(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.peak_interval_per_household(interval_dataset(spark, folder))


def approx_unique_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.approx_unique_devices_daily(interval_dataset(spark, folder))


# -- data quality ---------------------------------------------------------------------------


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return curation.classify(telemetry, devices)


def reject_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_rate_by_day(_classified(spark, folder))


def unknown_device_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_device_ids(reject_unknown_devices(spark, folder))


def inactive_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inactive_device_counts(reject_inactive_devices(spark, folder), read_table(spark, folder, "devices"))


def value_outliers(spark: SparkSession, folder: str, max_kwh: float = 50.0) -> DataFrame:
    return quality.value_outliers(fill_missing_values(spark, folder), max_kwh)


def null_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_key_audit(interval_dataset(spark, folder))


def wrong_household_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.wrong_household_readings(active_device_readings(spark, folder), read_table(spark, folder, "devices"))


def readings_lost_to_invalid_latest(spark: SparkSession, folder: str) -> DataFrame:
    telemetry, devices, _ = _inputs(spark, folder)
    return quality.readings_lost_to_invalid_latest(telemetry, devices)


def unit_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unit_mix_report(read_telemetry(spark, folder))


def correction_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.correction_summary_daily(read_telemetry(spark, folder))


def ingestion_lag_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingestion_lag_by_device(read_telemetry(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(read_telemetry(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_lag_quantiles(read_telemetry(spark, folder))


def approx_distinct_readings_daily(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_readings_daily(read_telemetry(spark, folder))


def interval_bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.interval_bounds_check(read_telemetry(spark, folder))


def missing_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_intervals(interval_dataset(spark, folder))


def overlapping_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Energy counted twice over all deliveries: accepted readings of one device and metric whose intervals overlap."""
    lines = reduce(DataFrame.unionByName, [read_telemetry(spark, folder, name) for name in DELIVERIES])
    return quality.overlapping_readings(V.active_device_readings(_known_unit_latest(lines), read_table(spark, folder, "devices")))


def estimate_missing_energy(spark: SparkSession, folder: str, max_kwh: float = 50.0) -> DataFrame:
    return estimates.missing_energy(active_device_readings(spark, folder), max_kwh)


def home_battery_savings(spark: SparkSession, folder: str, capacity_kwh: float = 10.0) -> DataFrame:
    return estimates.battery_savings(active_device_readings(spark, folder), capacity_kwh)


def device_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.device_day_completeness(interval_dataset(spark, folder))


def orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_devices(read_table(spark, folder, "devices"), read_table(spark, folder, "households"))


def households_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.households_without_readings(read_table(spark, folder, "households"), interval_dataset(spark, folder))


def silent_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silent_active_devices(read_table(spark, folder, "devices"), interval_dataset(spark, folder))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_dimension_keys(read_table(spark, folder, "households"), read_table(spark, folder, "devices"))


def household_asset_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    households, devices = read_table(spark, folder, "households"), read_table(spark, folder, "devices")
    return quality.household_asset_conflicts(households, devices, interval_dataset(spark, folder))


def delivery_quality_alerts(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Reject rates of three deliveries as they arrived, against the delivery before."""
    deliveries = [read_telemetry(spark, folder, name) for name in DELIVERIES]
    return monitoring.delivery_quality(deliveries, read_table(spark, folder, "devices"), factor)


# -- files in and out -----------------------------------------------------------------------


def write_interval_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows written as headed CSV to a new output folder and read back."""
    path = sinks.work_folder(spark, "interval-csv")
    sinks.write_interval_csv(interval_dataset(spark, folder), path)
    return sinks.read_interval_csv(spark, path)


def write_rejects_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table written as CSV, one folder per reject kind, and read back."""
    path = sinks.work_folder(spark, "rejects-csv")
    sinks.write_rejects_by_kind(rejected_records(spark, folder), path)
    return sinks.read_rejects_by_kind(spark, path)


def partitioned_interval_write(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows written partitioned by ``report_date``, the first date rewritten alone, read back whole."""
    path = sinks.work_folder(spark, "intervals-by-date")
    intervals = interval_dataset(spark, folder)
    sinks.write_dataset(intervals, path, "report_date")
    first_date = sinks.read_dataset(spark, path, INTERVAL).agg(F.min("report_date")).first()[0]
    sinks.overwrite_partitions(intervals.filter(F.col("report_date") == F.lit(first_date)), path, "report_date")
    return sinks.read_dataset(spark, path, INTERVAL)


# -- later deliveries -----------------------------------------------------------------------


def _deliveries_applied(
    spark: SparkSession, folder: str, names: tuple[str, ...], tables: tuple[str, ...], run_at: tuple[dt.datetime, ...] = ()
) -> StoredCuration:
    """Stored tables after each delivery in turn; the first is run 1."""
    devices, households = read_table(spark, folder, "devices"), read_table(spark, folder, "households")
    store = StoredCuration(spark, sinks.work_folder(spark, "curated"), devices, households, tables=tables)
    for run, name in enumerate(names, 1):
        lines = read_telemetry(spark, folder, name)
        store.apply(lines, run, run_at[run - 1] if run_at else as_of_instant(lines))
    return store


TWO_DELIVERIES = ("telemetry", "telemetry_updates")
DELIVERIES = ("telemetry", "telemetry_updates", "telemetry_updates_2")
RUN_INSTANTS = tuple(dt.datetime(2026, month, day, tzinfo=dt.timezone.utc) for month, day in ((5, 8), (5, 23), (6, 7)))
SUMMARY = ("intervals", "summary")


def merge_telemetry_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored latest-version table after the later delivery is merged into it."""
    lines = read_telemetry(spark, folder)
    nothing = spark.createDataFrame([], "device_id string")  # versions don't depend on the dimensions
    store = StoredCuration(spark, sinks.work_folder(spark, "latest"), nothing, nothing, tables=())
    store.apply(lines, 1)
    store.apply(read_telemetry(spark, folder, "telemetry_updates"), 2)
    return store.table("latest")


def incremental_interval_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows after a later delivery, only those of changed readings rewritten."""
    return _deliveries_applied(spark, folder, TWO_DELIVERIES, ("intervals", "rejects")).table("intervals")


def incremental_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary after a later delivery."""
    return _deliveries_applied(spark, folder, TWO_DELIVERIES, SUMMARY).table("summary")


def incremental_rejected_records(
    spark: SparkSession, folder: str, run_at: tuple[dt.datetime, ...] = RUN_INSTANTS
) -> DataFrame:
    """The audit table after two later deliveries; each row has the instant of the run that last revised it."""
    return _deliveries_applied(spark, folder, DELIVERIES, ("rejects",), run_at).table("rejects")


def published_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each household-day's figures over three runs, and the runs that published it."""
    return _deliveries_applied(spark, folder, DELIVERIES, SUMMARY).summary_history()


def curated_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows that each of two later deliveries added or removed, for copies that follow without reloading."""
    store = _deliveries_applied(spark, folder, DELIVERIES, ("intervals",))
    runs = [store.interval_changes(run).select(F.lit(run).cast("long").alias("run"), "*") for run in (2, 3)]
    return runs[0].unionByName(runs[1])


def replay_rejected_units(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows gained when the stored tables come to accept MJ, MWh and padded units.

    Readings once rejected for their unit are judged again, and curated rows, rejects and summary follow.
    """
    store = _deliveries_applied(spark, folder, ("telemetry",), TABLES)
    store.apply_units(ALL_ENERGY_UNITS, 2, as_of_instant(read_telemetry(spark, folder)))
    gained = store.interval_changes(2).filter("change = 'added'")
    repeated = gained.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*INTERVAL.fieldNames())


def changed_household_days(spark: SparkSession, folder: str) -> DataFrame:
    """Household-days that a later delivery added, removed or changed."""
    store = _deliveries_applied(spark, folder, TWO_DELIVERIES, SUMMARY)
    return summary_changes.changed_household_days(store.table("summary", 1), store.table("summary", 2))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per local date before and after a later delivery."""
    store = _deliveries_applied(spark, folder, TWO_DELIVERIES, SUMMARY)
    return summary_changes.correction_impact(store.table("summary", 1), store.table("summary", 2))
