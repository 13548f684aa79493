"""Streamed and incrementally applied results equal a batch build over the same lines.

All readings below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os

from conftest import rows_of
from test_rules import TELEMETRY_DDL, line
from tidewatt.functions.energy import ALL_ENERGY_UNITS
from tidewatt.operators import versions
from tidewatt.plans import curation, summaries, summary_changes
from tidewatt.plans.stored_curation import StoredCuration
from tidewatt.sources.tables import typed_telemetry
from tidewatt.streaming import curation_stream as S

RUN_AT = dt.datetime(2026, 5, 1)

BATCHES = [
    [line(1, "A"), line(2, "B", unit="MJ"), line(3, "C", device="DEV9"), line(4, "D", value=None)],
    [line(5, "B", ingested="2026-03-03T00:00:00Z"), line(6, "E", hh="HH2", device="DEV3"), line(7, None)],
    # A correction of A delivered late, and a replay of C with its original ingestion instant.
    [line(8, "A", value=2.5, ingested="2026-03-09T00:00:00Z", corr=True), line(9, "C", device="DEV9"),
     line(10, "F", start="2026-04-04T14:00:00Z", end="2026-04-04T14:30:00Z")],
]


def _dims(spark):
    devices = spark.createDataFrame(
        [("DEV1", "HH1", "grid_meter", "kWh", "active"), ("DEV3", "HH2", "grid_meter", "kWh", "active")],
        "device_id string, household_id string, device_type string, register_unit string, status string",
    )
    households = spark.createDataFrame(
        [("HH1", "Otago", None, True, False, False), ("HH2", None, None, None, None, None)],
        "household_id string, region string, installation_date date, has_solar boolean, "
        "has_battery boolean, has_ev_charger boolean",
    )
    return devices, households


def _lines(spark, rows):
    return typed_telemetry(spark.createDataFrame(rows, TELEMETRY_DDL))


def _expected(spark, devices, households):
    every = _lines(spark, [r for b in BATCHES for r in b])
    intervals = curation.interval_dataset(every, devices, households)
    return every, intervals, curation.rejected_records(every, devices, RUN_AT), summaries.daily_summary(intervals)


def test_stream_of_files_equals_batch_build(spark, scratch):
    devices, households = _dims(spark)
    source = os.path.join(scratch, "source")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, TELEMETRY_DDL).coalesce(1).write.mode("append").parquet(source)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    S.start(S.read_line_stream(spark, source), store, os.path.join(scratch, "checkpoint")).awaitTermination()
    every, intervals, rejects, summary = _expected(spark, devices, households)
    assert rows_of(store.table("intervals")) == rows_of(intervals)
    assert rows_of(store.table("rejects")) == rows_of(rejects)
    assert rows_of(store.table("summary")) == rows_of(summary)
    assert rows_of(store.table("latest")) == rows_of(versions.latest_readings(every))


def test_replayed_micro_batch_is_not_counted_twice(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    store.apply(_lines(spark, BATCHES[0]), 0)
    store.apply(_lines(spark, BATCHES[1]), 1)
    store.apply(_lines(spark, BATCHES[1]), 1)
    resumed = StoredCuration(spark, store.output, devices, households, run_at=RUN_AT)
    resumed.apply(_lines(spark, BATCHES[2]), 2)
    _, intervals, rejects, summary = _expected(spark, devices, households)
    assert rows_of(resumed.table("summary")) == rows_of(summary)
    assert rows_of(resumed.table("rejects")) == rows_of(rejects)


def _files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names}


def _written(spark, store, update, name):
    """Rows that an update itself wrote to a table's piece."""
    folders = [folder for table, folder in store._pieces(update) if table == name and folder.startswith(f"updates/{update}-")]
    return sum(spark.read.parquet(f"{store.output}/{folder}").count() for folder in folders)


def test_an_update_writes_only_changed_rows(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    first = [line(i, f"R{i}", start=f"2026-04-{1 + i % 20:02}T00:00:00Z") for i in range(1, 101)]
    store.apply(_lines(spark, first), 0)
    old_files = _files(store.output)
    # R7's later version moves to another day, R8's is older than the stored one, N is new.
    store.apply(_lines(spark, [
        line(201, "R7", ingested=None, start="2026-04-25T00:00:00Z"), line(202, "R8", ingested="2026-03-01T00:00:00Z"), line(203, "N"),
    ]), 1)
    assert old_files <= _files(store.output)
    assert {name: _written(spark, store, 1, name) for name in ("latest", "intervals", "rejects", "replaced")} == {
        "latest": 2, "intervals": 2, "rejects": 2, "replaced": 1,
    }
    # R7's old day and new day, and that of N.
    assert _written(spark, store, 1, "summary") == 3
    assert {r.ingest_seq for r in store.table("rejects").collect()} == {7, 202}
    assert {r.ingest_seq for r in store.table("latest").collect()} == {*range(1, 101), 201, 203} - {7}
    assert {r.ingest_seq for r in store.table("latest", 0).collect()} == set(range(1, 101))
    assert store.table("intervals").count() == 101 and store.table("intervals", 0).count() == 100


def test_compacted_tables_and_updates_after_it(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    store.apply(_lines(spark, BATCHES[0]), 0)
    store.apply(_lines(spark, BATCHES[1]), 1)
    before = {name: rows_of(store.table(name)) for name in store.public}
    store.compact()
    assert {name: rows_of(store.table(name)) for name in store.public} == before
    assert not [name for name, _ in store._pieces() if name == "replaced"]
    store.apply(_lines(spark, BATCHES[2]), 2)
    every, intervals, rejects, summary = _expected(spark, devices, households)
    assert rows_of(store.table("intervals")) == rows_of(intervals)
    assert rows_of(store.table("rejects")) == rows_of(rejects)
    assert rows_of(store.table("summary")) == rows_of(summary)
    assert rows_of(store.table("latest")) == rows_of(versions.latest_readings(every))


def test_a_later_registry_rewrites_readings_of_changed_devices(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households)
    first, second, third = (dt.datetime(2026, 5, day) for day in (1, 2, 3))
    lines = _lines(spark, [r for b in BATCHES for r in b] + [line(20, "G", device="DEV9", unit="MJ")])
    store.apply(lines, 0, first)
    # DEV3 is retired and DEV9 registered; DEV1 stays as it is.
    later = devices.filter("device_id <> 'DEV3'").unionByName(
        spark.createDataFrame([("DEV9", "HH1", "battery", "kWh", "active")], devices.schema)
    )
    store.apply_registry(later, 1, second)
    intervals = curation.interval_dataset(lines, later, households)
    assert rows_of(store.table("intervals")) == rows_of(intervals)
    assert rows_of(store.table("summary")) == rows_of(summaries.daily_summary(intervals))
    rejects = curation.rejected_records(lines, later, RUN_AT)
    assert rows_of(store.table("rejects").drop("rejected_at")) == rows_of(rejects.drop("rejected_at"))
    instants = {r.ingest_seq: r.rejected_at for r in store.table("rejects").collect()}
    assert instants[6] == second and instants[20] == first  # E became unknown; G keeps its unknown unit
    assert _written(spark, store, 1, "latest") == 3  # C, E and G
    files = _files(store.output)
    store.apply_registry(later, 2, third)
    assert store.updates() == [0, 1]
    assert {f for f in _files(store.output) - files if "changed" not in f} == set()
    # Later deliveries are judged by the later registry.
    store.apply(_lines(spark, [line(30, "H", device="DEV9"), line(31, "I", hh="HH2", device="DEV3")]), 3, third)
    assert {r.reading_id for r in store.table("intervals").collect()} >= {"H"}
    assert {r.reading_id: r.reject_kind for r in store.table("rejects").filter("ingest_seq > 29").collect()} == {"I": "unknown_devices"}


def test_more_accepted_units_bring_rejected_readings_back(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households)
    first, second = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    lines = _lines(spark, [
        line(1, "A", 2.0), line(2, "B", 7.2, unit="MJ"), line(3, "C", 0.5, unit="mwh"), line(4, "D", 250.0, unit=" Wh "),
        line(5, "E", 3.0, unit="MJ", device="DEV9"), line(6, "F", unit=None), line(7, "G", unit="kWh\t"),
        line(8, "H", None, unit="MJ"), line(9, "I", 9.0, unit="MJ"), line(10, "I", 1.0, ingested=None, unit="litres"),
    ])
    store.apply(lines, 1, first)
    store.apply_units(ALL_ENERGY_UNITS, 2, second)
    gained = {(r.reading_id, r.value, r.unit, r.value_kwh) for r in store.interval_changes(2).collect()}
    assert gained == {("B", 7.2, "MJ", 2.0), ("C", 0.5, "mwh", 500.0), ("D", 250.0, " Wh ", 0.25), ("H", 0.0, "MJ", 0.0)}
    found = {r.ingest_seq: (r.reject_kind, r.rejected_at) for r in store.table("rejects").collect()}
    assert found == {
        5: ("unknown_devices", second), 6: ("unknown_unit", first), 7: ("unknown_unit", first), 8: ("missing_values", second),
        9: ("duplicates", first), 10: ("unknown_unit", first),
    }
    assert [r.total_consumption_kwh for r in store.table("summary").collect()] == [504.25]
    assert _written(spark, store, 2, "latest") == 5
    store.apply_units(ALL_ENERGY_UNITS, 3, second)
    assert store.updates() == [1, 2]
    # Later deliveries and compacted tables keep the units; all tables equal a build that always accepted them.
    store.compact()
    more = _lines(spark, [line(20, "J", 36.0, unit="MJ")])
    store.apply(more, 4, second)
    classified = curation.classify(lines.unionByName(more), devices, ALL_ENERGY_UNITS)
    intervals = curation.interval_dataset_from_classified(classified, devices, households)
    assert rows_of(store.table("intervals")) == rows_of(intervals)
    assert rows_of(store.table("summary")) == rows_of(summaries.daily_summary(intervals))
    rejects = curation.rejected_records_from_classified(classified, second).drop("rejected_at")
    assert rows_of(store.table("rejects").drop("rejected_at")) == rows_of(rejects)


def test_rejects_keep_the_instant_of_their_kind(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households)
    first, second = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)
    store.apply(_lines(spark, [line(1, "A", unit="MJ"), line(2, "B", unit="MJ"), line(3, "B", ingested=None, unit="MJ")]), 0, first)
    store.apply(_lines(spark, [line(4, "A", ingested=None), line(5, "B", ingested="2026-03-01T00:00:00Z")]), 1, second)
    found = {r.ingest_seq: (r.reject_kind, r.rejected_at) for r in store.table("rejects").collect()}
    assert found == {1: ("duplicates", second), 2: ("duplicates", first), 3: ("unknown_unit", first), 5: ("duplicates", second)}


def test_summary_history_starts_anew_after_a_gap(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    day = {n: f"2026-03-0{n}T00:00:00Z" for n in (1, 2)}
    store.apply(_lines(spark, [line(1, "A", start=day[1]), line(2, "B", 5.0, start=day[2])]), 1)
    store.apply(_lines(spark, [line(3, "A", ingested="2026-03-03T00:00:00Z", start=day[2])]), 2)
    store.apply(_lines(spark, [line(4, "A", ingested="2026-03-04T00:00:00Z", start=day[1]), line(5, "C", start=day[2])]), 3)
    stretches = {(r.local_date.day, r.from_run, r.to_run, r.total_consumption_kwh) for r in store.summary_history().collect()}
    assert stretches == {(1, 1, 1, 1.0), (1, 3, None, 1.0), (2, 1, 1, 5.0), (2, 2, None, 6.0)}


def test_late_version_turns_unit_reject_into_duplicate(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    store.apply(_lines(spark, BATCHES[0]), 0)
    assert {r.reject_kind for r in store.table("rejects").filter("reading_id = 'B'").collect()} == {"unknown_unit"}
    store.apply(_lines(spark, BATCHES[1]), 1)
    assert {r.reject_kind for r in store.table("rejects").filter("reading_id = 'B'").collect()} == {"duplicates"}


def test_applying_a_delivery_twice_changes_nothing(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    for update, rows in enumerate([BATCHES[0] + BATCHES[1], BATCHES[2]]):
        store.apply(_lines(spark, rows), update)
    before = {name: rows_of(store.table(name)) for name in store.public}
    store.apply(_lines(spark, BATCHES[2]), 2, dt.datetime(2026, 6, 1))  # the same lines as an update of their own
    store.apply(_lines(spark, BATCHES[0]), 3, dt.datetime(2026, 6, 1))
    assert {name: rows_of(store.table(name)) for name in store.public} == before


def test_changed_household_days_and_correction_impact(spark, scratch):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households, run_at=RUN_AT)
    store.apply(_lines(spark, BATCHES[0] + BATCHES[1]), 0)
    store.apply(_lines(spark, BATCHES[2]), 1)
    before, after = store.table("summary", 0), store.table("summary", 1)
    changes = {(r.household_id, str(r.local_date)): (r.change, r.before_kwh, r.after_kwh)
               for r in summary_changes.changed_household_days(before, after).collect()}
    # Before: A 1.0 + B 1.0 + D 0.0 (missing, kept as zero) + the null-id line 1.0; the correction makes A 2.5.
    assert changes == {("HH1", "2026-03-01"): ("changed", 3.0, 4.5), ("HH1", "2026-04-05"): ("added", None, 1.0)}
    impact = {str(r.local_date): r.delta_kwh for r in summary_changes.correction_impact(before, after).collect()}
    assert impact == {"2026-03-01": 1.5, "2026-04-05": 1.0}
