"""Every report on one small set of extracts, with the rows it must return written out by hand.

All households, devices and readings are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from test_rules import TELEMETRY_DDL, line, telemetry
from tidewatt import queries as Q
from tidewatt.plans import quality

DEVICES = [
    ("D1", "HH1", "grid_meter", "kWh", "active"),
    ("D2", "HH1", "solar_inverter", "kWh", "inactive"),
    ("D3", "HH2", "battery", "kWh", "Active"),
    ("D4", "HH9", "ev_charger", "kWh", "active"),
    ("D5", "HH1", "grid_meter", "kWh", "active"),
]
HOUSEHOLDS = [("HH1", "Otago", True, False, None), ("HH2", None, False, False, False), ("HH3", "Otago", None, None, None)]


def at(time: str | None) -> str | None:
    return time and f"2026-03-01T{time}Z"


def reading(seq, rid, device, start, end, value=1.0, **more):
    return line(seq, rid, value, **{"device": device, "start": at(start), "end": at(end), "ingested": at("04:00:00")} | more)


LINES = [
    reading(1, "A", "D1", "00:00:00", "00:30:00", 1000.0, unit="Wh", ingested=at("01:00:00")),
    reading(2, "A", "D1", "00:00:00", "00:30:00", 1500.0, unit="Wh", corr=True),
    reading(3, "B", "D1", "00:30:00.5", "01:00:00.5", None),
    reading(4, "C", "D2", "00:00:00", "00:30:00", 2.0),
    reading(5, "D", "D3", "00:00:00", "00:30:00", 3.0, hh="HH2"),
    reading(6, "E", "D9", "00:00:00", "00:30:00", 4.0),
    reading(7, "F", "D1", "00:00:00", "00:30:00", 5.0, unit="MJ"),
    reading(8, "G", None, "00:00:00", "00:30:00", 6.0),
    reading(9, "H", "D4", "12:00:00", "12:30:00", 7.0, hh="HH9", metric="ev_charging"),  # 1 a.m. the next day, local time
    reading(10, "I", "D1", "02:00:00", "02:30:00", 8.0, hh="HH2"),  # filed under a household that is not its device's
    reading(11, None, "D1", None, "02:30:00", 9.0),
]
UPDATES = [reading(12, "A", "D1", "00:00:00", "00:30:00", ingested=at("00:40:00")), reading(13, "X", "D1", "03:00:00", "03:30:00", unit="MJ")]


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extracts"))
    tables = {
        "telemetry": (LINES, TELEMETRY_DDL), "telemetry_updates": (UPDATES, TELEMETRY_DDL), "telemetry_updates_2": ([], TELEMETRY_DDL),
        "devices": (DEVICES, "device_id string, household_id string, device_type string, register_unit string, status string"),
        "households": (HOUSEHOLDS, "household_id string, region string, has_solar boolean, has_battery boolean, has_ev_charger boolean"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "households":
            df = df.selectExpr("*", "DATE '2024-01-01' AS installation_date")
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


MARCH_1, MARCH_2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
UNKNOWN, INACTIVE = "device_id not in devices.json", "device status is not active"


def test_export_is_in_reporting_order(spark, extracts):
    assert [row.reading_id for row in Q.sorted_interval_export(spark, extracts).collect()] == ["A", "B", None, "I", "H"]


def test_fractions_of_a_second_make_a_line_late(spark):
    lines = telemetry(spark, [
        line(1, "A", end=at("00:30:00"), ingested=at("01:30:00")), line(2, "B", end=at("00:30:00"), ingested=at("01:30:00.25")),
        line(3, "C", end=at("00:30:00.5"), ingested=at("00:30:00")),
    ])
    assert rows_of(quality.ingestion_lag_by_device(lines)) == [("DEV1", 3, 2399.916666667, 3600, 1)]
    assert rows_of(quality.late_arrival_report(lines), ["lag_hours", "lines"]) == [(-1, 1), (1, 2)]
