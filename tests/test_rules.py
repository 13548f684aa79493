"""Curation rules on small rows built here, including the odd cases the rules name.

All ids, devices and readings below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidewatt.operators import versions
from tidewatt.plans import curation, summaries
from tidewatt.sources.tables import typed_telemetry

TELEMETRY_DDL = (
    "ingest_seq long, reading_id string, device_id string, household_id string, interval_start_utc string, "
    "interval_end_utc string, metric string, value double, unit string, ingested_at string, is_correction boolean"
)


def line(seq, rid, value=1.0, unit="kWh", ingested="2026-03-02T00:00:00Z", device="DEV1", hh="HH1",
         start="2026-03-01T00:00:00Z", end="2026-03-01T00:30:00Z", metric="grid_import", corr=None):
    return (seq, rid, device, hh, start, end, metric, value, unit, ingested, corr)


@pytest.fixture
def dims(spark):
    devices = spark.createDataFrame(
        [
            ("DEV1", "HH1", "grid_meter", "kWh", "active"),
            ("DEV2", "HH1", "solar_inverter", "kWh", "inactive"),
            ("DEV3", "HH2", "grid_meter", "kWh", "Active"),
            ("DEV3", "HH2", "grid_meter", "kWh", "active"),
        ],
        "device_id string, household_id string, device_type string, register_unit string, status string",
    )
    households = spark.createDataFrame(
        [("HH1", "Otago", dt.date(2024, 1, 1), True, False, False)],
        "household_id string, region string, installation_date date, has_solar boolean, "
        "has_battery boolean, has_ev_charger boolean",
    )
    return devices, households


def telemetry(spark, rows):
    return typed_telemetry(spark.createDataFrame(rows, TELEMETRY_DDL))


def test_latest_version_prefers_null_ingestion_then_later_instant_then_sequence(spark):
    rows = [
        line(1, "R1", ingested="2026-03-02T00:00:00Z"),
        line(2, "R1", ingested=None),
        line(3, "R1", ingested="2026-03-05T00:00:00Z"),
        line(4, "R2", ingested="2026-03-02T00:00:00Z"),
        line(5, "R2", ingested="2026-03-02T00:00:00+00:00"),
        line(6, "R3", ingested="2026-03-09T00:00:00Z"),
        line(7, "R3", ingested="2026-03-02T00:00:00Z", corr=True),
        line(8, None),
        line(9, None, ingested="2026-03-01T00:00:00Z"),
    ]
    latest = versions.latest_readings(telemetry(spark, rows))
    assert sorted(r.ingest_seq for r in latest.collect()) == [2, 5, 6, 8]


def test_lines_are_dealt_by_reading_before_they_are_sorted(spark):
    rows = [line(1, "A"), line(2, "A"), line(3, None), line(4, None), line(5, "B"), line(5, "B")]
    latest = versions.latest_readings(telemetry(spark, rows))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    dealt = plan.split("Exchange hashpartitioning(reading_id")
    assert len(dealt) == 2 and "Sort [" not in dealt[1]
    assert rows_of(latest, ["ingest_seq"]) == [(2,), (4,), (5,)]


def test_classification_order_and_reasons(spark, dims):
    devices, households = dims
    rows = [
        line(1, "A", unit="MJ"),
        line(2, "B", device="DEV9"),
        line(3, "C", device="DEV2"),
        line(4, "D", device="DEV3", hh="HH2"),
        line(5, "E", value=None),
        line(6, "F", value=float("nan"), unit=" kWh"),
        line(7, "G", value=500.0, unit="wH"),
        line(8, "G", value=400.0, unit="Wh", ingested="2026-03-01T00:00:00Z"),
        line(9, "H", device=None),
    ]
    classified = curation.classify(telemetry(spark, rows), devices)
    kinds = {r.ingest_seq: r.reject_kind for r in classified.collect()}
    assert kinds == {1: "unknown_unit", 2: "unknown_devices", 3: "inactive_devices", 4: None, 5: None,
                     6: "unknown_unit", 7: None, 8: "duplicates", 9: "unknown_devices"}
    rejects = curation.rejected_records_from_classified(classified, dt.datetime(2026, 5, 1))
    by_seq = {r.ingest_seq: r for r in rejects.collect()}
    assert set(by_seq) == {1, 2, 3, 5, 6, 8, 9}
    assert by_seq[5].reject_kind == "missing_values" and by_seq[5].value is None
    assert by_seq[8].reject_kind == "duplicates" and by_seq[8].value_kwh is None


def test_curated_rows_fill_missing_and_convert_wh(spark, dims):
    devices, households = dims
    rows = [line(1, "A", value=None), line(2, "B", value=1250.0, unit="WH")]
    intervals = curation.interval_dataset(telemetry(spark, rows), devices, households)
    got = {r.reading_id: (r.value, r.value_kwh, r.region, r.device_type) for r in intervals.collect()}
    assert got == {"A": (0.0, 0.0, "Otago", "grid_meter"), "B": (1250.0, 1.25, "Otago", "grid_meter")}


def test_report_date_follows_new_zealand_daylight_time(spark, dims):
    devices, households = dims
    rows = [
        # 11:00 UTC is midnight NZDT (+13) before 2026-04-05 and 23:00 NZST (+12) after it.
        line(1, "A", start="2026-03-31T11:00:00Z", end="2026-03-31T11:30:00Z"),
        line(2, "B", start="2026-04-10T11:00:00Z", end="2026-04-10T11:30:00Z"),
        line(3, "C", start="2026-04-10 12:00:00", end="2026-04-10 12:30:00"),
        line(4, "D", start="2026-04-11T00:00:00+12:00", end="2026-04-11T00:30:00+12:00"),
    ]
    intervals = curation.interval_dataset(telemetry(spark, rows), devices, households)
    dates = {r.reading_id: r.report_date for r in intervals.collect()}
    assert dates == {"A": dt.date(2026, 4, 1), "B": dt.date(2026, 4, 10), "C": dt.date(2026, 4, 11),
                     "D": dt.date(2026, 4, 11)}


@pytest.mark.parametrize("values,expected", [([0.125], 0.12), ([1.015], 1.01), ([0.545], 0.55),
                                            ([0.1, 0.2], 0.3), ([0.005, 0.01], 0.02)])
def test_daily_total_rounds_exact_sum_half_even(spark, values, expected):
    intervals = spark.createDataFrame(
        [("HH1", dt.date(2026, 3, 1), f"R{i}", "DEV1", v) for i, v in enumerate(values)],
        "household_id string, report_date date, reading_id string, device_id string, value_kwh double",
    )
    (row,) = summaries.daily_summary(intervals).collect()
    assert row.total_consumption_kwh == expected and row.record_count == len(values)


def test_repeated_dimension_keys_multiply_rows(spark, dims):
    devices, households = dims
    households = households.unionByName(households.withColumn("region", F.lit("otago ")))
    intervals = curation.interval_dataset(telemetry(spark, [line(1, "A")]), devices, households)
    assert sorted(r.region for r in intervals.collect()) == ["Otago", "otago "]
    (row,) = summaries.daily_summary(intervals).collect()
    assert row.record_count == 2 and row.unique_devices == 1


def test_empty_input_gives_zero_counts(spark, dims):
    devices, households = dims
    report = curation.quality_report(telemetry(spark, []), devices, households)
    (row,) = report.collect()
    assert all(v == 0 for v in row.asDict().values())


def test_unparsable_instant_fails(spark, dims):
    with pytest.raises(Exception):
        telemetry(spark, [line(1, "A", start="yesterday")]).collect()


def test_rows_helper_sorts_nulls(spark):
    df = spark.createDataFrame([(None,), ("a",)], "x string")
    assert rows_of(df) == sorted([(None,), ("a",)], key=repr)
