"""Delivery-file readers, output writers and the batch job on files built here.

All households, devices and readings below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tidewatt.sources import sinks
from tidewatt.sources.schemas import INTERVAL

HOUSEHOLDS_CSV = (
    "household_id,region,installation_date,has_solar,has_battery,has_ev_charger\n"
    "HH1,Manawatū-Whanganui,2024-02-29,true,false,\n"
    "HH2,otago ,,false,true,true\n"
    "HH2,Hawke's Bay,2023-01-01,,,\n"
)

DEVICES_JSON = """[
  {"device_id": "DEV1", "household_id": "HH1", "device_type": "grid_meter", "register_unit": "kWh",
   "status": "active"},
  {"device_id": "DEV2", "household_id": "HH2", "status": " active"},
  {"device_id": "DEV1", "household_id": "HH1", "device_type": "grid_meter", "register_unit": "kWh",
   "status": "active"}
]
"""

TELEMETRY_JSONL = [
    '{"reading_id":"R1","device_id":"DEV1","household_id":"HH1","interval_start_utc":"2026-03-01T00:00:00Z",'
    '"interval_end_utc":"2026-03-01T00:30:00Z","metric":"grid_import","value":"0.319","unit":"kWh",'
    '"ingested_at":"2026-03-01T00:35:00Z"}',
    '{"ingested_at":"2026-03-01 00:40:00","unit":"Wh","value":512,"metric":"grid_import",'
    '"interval_end_utc":"2026-03-01T13:30:00+13:00","interval_start_utc":"2026-03-01T13:00:00+13:00",'
    '"device_id":12345,"reading_id":"R2","extra":[1,2]}',
    '{"reading_id":"R1","device_id":"DEV1","household_id":"H\\u0048\\u0031","value":null,"unit":"kWh",'
    '"is_correction":true,"interval_start_utc":"2026-03-01T00:00:00.000Z","ingested_at":"2026-03-03T00:00:00Z"}',
]


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _job_inputs(scratch):
    hh = _write(os.path.join(scratch, "in", "households.csv"), HOUSEHOLDS_CSV)
    dev = _write(os.path.join(scratch, "in", "devices.json"), DEVICES_JSON)
    tel = _write(os.path.join(scratch, "in", "telemetry.jsonl"), "\n".join(TELEMETRY_JSONL) + "\n")
    return hh, dev, tel


def test_single_date_overwrite_leaves_other_dates(spark, scratch):
    rows = [(f"R{i}", dt.date(2026, 3, 1 + i % 3)) for i in range(9)] + [("RN", None)]
    df = spark.createDataFrame(rows, "reading_id string, report_date date")
    path = os.path.join(scratch, "by-date")
    sinks.write_dataset(df, path, "report_date")
    one_day = df.filter("report_date = DATE'2026-03-02'").limit(1)
    sinks.overwrite_partitions(one_day, path, "report_date")
    back = sinks.read_dataset(spark, path, df.schema)
    assert back.count() == 8
    assert back.filter("report_date = DATE'2026-03-02'").count() == 1
    assert back.filter("report_date IS NULL").count() == 1
    assert INTERVAL["report_date"].dataType.simpleString() == "date"
