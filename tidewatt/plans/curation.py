"""The curated interval dataset and the audit table, from one classification.

Every telemetry line is classified once: it is either kept or set aside with
the first reject kind that applies, in this order:

1. ``duplicates``       not its reading's latest version (decided before any check)
2. ``unknown_unit``     latest, but the unit is neither Wh nor kWh in any case
3. ``unknown_devices``  the device id is not registered (exact text; null never is)
4. ``inactive_devices`` no registry row of the device has status exactly 'active'

Kept lines whose value is null or NaN are also copied to the audit table as
``missing_values`` and stay in the curated data with 0.0. Curated rows, the
audit table and run metrics are all filters or aggregates of the same
classified frame, so a job that persists it computes the classification once.
Curated rows alone need no classified frame: see ``latest_kept_lines``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import METER_UNITS, Units, is_missing, to_kwh, unit_is_known
from tidewatt.functions.instants import local_date
from tidewatt.operators import validation as V
from tidewatt.operators.enrich import add_report_date, enrich_devices, enrich_households
from tidewatt.operators.versions import flag_latest, latest_readings
from tidewatt.sources.schemas import INTERVAL_COLUMNS, REJECT_COLUMNS, TELEMETRY_COLUMNS

REJECT_KINDS = ["duplicates", "unknown_unit", "unknown_devices", "inactive_devices", "missing_values"]

REJECT_REASONS = {
    "duplicates": V.REASON_DUPLICATE,
    "unknown_unit": V.REASON_UNKNOWN_UNIT,
    "unknown_devices": V.REASON_UNKNOWN_DEVICE,
    "inactive_devices": V.REASON_INACTIVE_DEVICE,
    "missing_values": V.REASON_MISSING_VALUE,
}


def classify(telemetry: DataFrame, devices: DataFrame, units: Units = METER_UNITS) -> DataFrame:
    """Every telemetry line with ``is_latest``, ``value_kwh``, ``reject_kind`` and ``was_missing``.

    ``reject_kind`` is null for kept lines. ``value_kwh`` is the converted
    value (the raw value for an unknown unit) and null for superseded lines.
    """
    return judge(flag_latest(telemetry), devices, units)


def judge(flagged: DataFrame, devices: DataFrame, units: Units = METER_UNITS) -> DataFrame:
    """Lines already flagged with ``is_latest``, classified as by ``classify``."""
    lookup = V.device_activity(devices).select(
        F.col("device_id").alias("_dev_id"), F.col("active").alias("_dev_active")
    )
    joined = flagged.join(lookup, flagged["device_id"] == lookup["_dev_id"], "left")
    kind = (
        F.when(~F.col("is_latest"), F.lit("duplicates"))
        .when(~unit_is_known("unit", units), F.lit("unknown_unit"))
        .when(F.col("_dev_id").isNull(), F.lit("unknown_devices"))
        .when(~F.col("_dev_active"), F.lit("inactive_devices"))
    )
    return joined.select(
        *TELEMETRY_COLUMNS,
        "is_latest",
        F.when(F.col("is_latest"), to_kwh("value", "unit", units)).alias("value_kwh"),
        kind.alias("reject_kind"),
    ).withColumn("was_missing", F.col("reject_kind").isNull() & is_missing("value"))


def kept_lines(classified: DataFrame) -> DataFrame:
    """Latest versions with a known unit and a known, active device; values still unfilled."""
    return classified.filter(F.col("reject_kind").isNull()).select(*TELEMETRY_COLUMNS, "value_kwh")


def enriched_telemetry(
    kept: DataFrame, devices: DataFrame, households: DataFrame, frequent: list[str | None] | None = None
) -> DataFrame:
    """Kept lines, zero-filled, with device and household attributes attached."""
    return enrich_households(enrich_devices(V.fill_missing_values(kept), devices), households, frequent)


def _intervals(
    kept: DataFrame, devices: DataFrame, households: DataFrame, zone: str, *more: str, frequent: list[str | None] | None = None
) -> DataFrame:
    enriched = enriched_telemetry(kept, devices, households, frequent)
    return add_report_date(enriched, zone).select(*INTERVAL_COLUMNS, *more)


def interval_dataset_from_classified(
    classified: DataFrame, devices: DataFrame, households: DataFrame, zone: str = DEFAULT_ZONE, *more: str,
    frequent: list[str | None] | None = None,
) -> DataFrame:
    """Curated rows of the kept lines; ``more`` names telemetry columns to carry along, ``frequent`` households whose
    readings are spread over many tasks."""
    return _intervals(kept_lines(classified), devices, households, zone, *more, frequent=frequent)


def latest_kept_lines(telemetry: DataFrame, devices: DataFrame) -> DataFrame:
    """The same rows as ``kept_lines`` of the classified telemetry, without carrying the rejects along."""
    return V.active_device_readings(V.keep_known_units(latest_readings(telemetry)), devices)


def interval_dataset(
    telemetry: DataFrame, devices: DataFrame, households: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """The curated interval dataset: one row per surviving latest version and dimension match."""
    return _intervals(latest_kept_lines(telemetry, devices), devices, households, zone)


def reason_of(kind: Column) -> Column:
    expr = F.when(kind == F.lit(REJECT_KINDS[0]), F.lit(REJECT_REASONS[REJECT_KINDS[0]]))
    for k in REJECT_KINDS[1:]:
        expr = expr.when(kind == F.lit(k), F.lit(REJECT_REASONS[k]))
    return expr


def run_instant(run_at: dt.datetime | Column | None) -> Column:
    """A timestamp literal for the run; ``None`` takes the current time once."""
    if isinstance(run_at, Column):
        return run_at.cast("timestamp")
    if run_at is None:
        run_at = dt.datetime.now(dt.timezone.utc)
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_at).cast("timestamp")


def rejected_records_from_classified(classified: DataFrame, run_at: dt.datetime | Column | None = None) -> DataFrame:
    """One audit row per set-aside line; missing-value lines carry null value and value_kwh."""
    rejected = classified.filter(F.col("reject_kind").isNotNull() | F.col("was_missing"))
    kind = F.coalesce(F.col("reject_kind"), F.lit("missing_values"))
    missing = F.col("reject_kind").isNull()
    return rejected.select(
        *[c for c in TELEMETRY_COLUMNS if c != "value"],
        F.when(missing, F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        F.when(missing, F.lit(None).cast("double")).otherwise(F.col("value_kwh")).alias("value_kwh"),
        kind.alias("reject_kind"),
        reason_of(kind).alias("rejected_reason"),
        run_instant(run_at).alias("rejected_at"),
    ).select(*REJECT_COLUMNS)


def rejected_records(
    telemetry: DataFrame, devices: DataFrame, run_at: dt.datetime | Column | None = None
) -> DataFrame:
    """The audit table of every line set aside by curation."""
    return rejected_records_from_classified(classify(telemetry, devices), run_at)


def quality_report(
    telemetry: DataFrame, devices: DataFrame, households: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """One row of run counts; all zero for empty input.

    Lines are counted by device, household and kind first. Each count of kept lines is then
    multiplied by how often the dimensions list its keys, which is how often curated rows repeat.
    """
    kind = F.coalesce("reject_kind", F.lit("kept")).alias("kind")
    groups = classify(telemetry, devices).groupBy("device_id", "household_id", kind).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_latest") & (F.lower("unit") == "wh")).alias("wh"),
        F.count_if("was_missing").alias("missing"),
        F.count_if(local_date("interval_start_utc", zone).isNull()).alias("undated"),
    )
    listed_devices = devices.groupBy(
        F.col("device_id").cast("string").alias("_device"), F.col("household_id").alias("_owner")
    ).agg(F.count(F.lit(1)).alias("_device_rows"))
    listed_households = households.groupBy(F.col("household_id").alias("_household")).agg(
        F.count(F.lit(1)).alias("_household_rows")
    )
    same_device = (F.col("device_id") == F.col("_device")) & F.col("household_id").eqNullSafe(F.col("_owner"))
    counted = groups.join(listed_devices, same_device, "left").join(
        listed_households, F.col("household_id").eqNullSafe(F.col("_household")), "left"
    )
    copies = F.coalesce("_device_rows", F.lit(1)) * F.coalesce("_household_rows", F.lit(1))

    def total(count: Column, of: str | None = None) -> Column:
        wanted = count if of is None else F.when(F.col("kind") == of, count)
        return F.coalesce(F.sum(wanted), F.lit(0))

    lines = F.col("lines")
    return counted.agg(
        total(lines).alias("input_lines"),
        total(lines, "duplicates").alias("superseded_versions"),
        total(F.col("wh")).alias("wh_conversions"),
        total(lines, "unknown_unit").alias("unknown_unit"),
        total(lines, "unknown_devices").alias("unknown_devices"),
        total(lines, "inactive_devices").alias("inactive_devices"),
        total(F.col("missing")).alias("missing_values"),
        total(F.col("undated") * copies, "kept").alias("null_report_dates"),
        total(lines * copies, "kept").alias("output_rows"),
    )


def sorted_interval_export(intervals: DataFrame) -> DataFrame:
    """Curated rows in reporting order: household, start, device, reading, ingestion."""
    return intervals.orderBy(
        F.col("household_id").asc_nulls_last(),
        F.col("interval_start_utc").asc_nulls_last(),
        F.col("device_id").asc_nulls_last(),
        F.col("reading_id").asc_nulls_last(),
        F.col("ingested_at").asc_nulls_last(),
    )
