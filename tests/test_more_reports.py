"""Estimates, overlaps, damaged lines, change feeds and frequent households, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from test_rules import dims, line, telemetry
from tidewatt.operators.enrich import enrich_households, frequent_households
from tidewatt.plans import estimates, quality
from tidewatt.plans.stored_curation import StoredCuration
from tidewatt.sources.schemas import INTERVAL_COLUMNS

START = dt.datetime(2026, 3, 1)


def readings(spark, rows):
    """Readings from (device, household, start, metric, kWh)."""
    schema = "device_id string, household_id string, interval_start_utc timestamp, metric string, value double"
    return spark.createDataFrame(rows, schema).withColumn("value_kwh", F.col("value"))


def test_overlaps_equal_comparing_all_pairs(spark):
    numbers = random.Random(5)
    rows = []
    for seq in range(400):
        start = START + dt.timedelta(minutes=numbers.randrange(0, 60 * 24 * 20, 15))
        minutes = numbers.choice([30, 30, 30, 30, 60, 61, 15, 0, -30, 60 * 30, 60 * 24 * 15, 60 * 24 * 4000])
        rows.append((seq, numbers.choice("ab"), numbers.choice("xyz"), start, start + dt.timedelta(minutes=minutes)))
    rows += [(900, "a", "x", None, START), (901, "a", "x", START, None), (902, "c", "x", dt.datetime(1960, 1, 1), START)]
    df = spark.createDataFrame(rows, "ingest_seq long, device_id string, metric string, interval_start_utc timestamp, interval_end_utc timestamp")
    whole = [r for r in rows if r[3] and r[4] and r[3] < r[4]]
    expected = [
        (a[0], b[0], a[1], a[2], max(a[3], b[3]), min(a[4], b[4]))
        for a, b in combinations(whole, 2) if a[1:3] == b[1:3] and a[3] < b[4] and b[3] < a[4]
    ]
    assert len(expected) > 100
    assert rows_of(quality.overlapping_readings(df)) == sorted(expected, key=repr)


def test_missing_half_hours_take_the_mean_of_their_time_of_day(spark):
    def at(day, hour, minute=0):
        return START + dt.timedelta(days=day, hours=hour, minutes=minute)

    rows = [
        ("D", "H", at(0, 0), "grid_import", 2.0), ("D", "H", at(0, 0, 30), "grid_import", 1.0),
        ("D", "H", at(1, 0), "grid_export", 4.0), ("D", "H", at(1, 0), "grid_export", 60.0), ("D", "H", at(1, 0), "grid_export", float("nan")),
        ("D", "H", at(2, 0, 30), "grid_import", None), ("E", "H", at(2, 0), "grid_import", 9.0),
    ]
    found = {
        (r.interval_start_utc, r.metric): r.estimated_kwh for r in estimates.missing_energy(readings(spark, rows)).collect()
    }
    assert len({start for start, _ in found}) == 2 * 48 + 2 - 4
    assert found[at(2, 0), "grid_import"] == 1.0 and found[at(2, 0), "grid_export"] == 2.0
    assert found[at(1, 0, 30), "grid_import"] == 1.0
    assert found[at(1, 5), None] is None


def replay(nets, capacity):
    stored = import_left = export_left = 0.0
    for net in nets:
        if net < 0:
            taken = min(-net, capacity - stored)
            stored, export_left = stored + taken, export_left - net - taken
        else:
            given = min(net, stored)
            stored, import_left = stored - given, import_left + net - given
    return import_left, export_left, stored


def test_battery_replays_nets_in_order(spark):
    numbers = random.Random(3)
    nets = [numbers.choice([-1, 1]) * numbers.randrange(80) / 8 for _ in range(300)]
    rows = [("D", "H", START + dt.timedelta(minutes=30 * i), "grid_import" if net > 0 else "grid_export", abs(net)) for i, net in enumerate(nets)]
    rows += [("D", "H", START, "grid_import", 1.5), ("D2", "H", START, "grid_export", 1.5)]  # cancel each other
    rows += [("D", "H", START, "solar_generation", 9.0), ("D", None, START, "grid_import", 9.0), ("D", "H", None, "grid_import", 9.0)]
    rows += [("D", "H2", START, "grid_import", float("nan"))]
    numbers.shuffle(rows)
    left_in, left_out, stored = replay(nets, 10.0)
    total_in, total_out = sum(n for n in nets if n > 0), -sum(n for n in nets if n < 0)
    expected = [("H", total_in, total_out, left_in, left_out, stored), ("H2", 0.0, 0.0, 0.0, 0.0, 0.0)]
    found = sorted(map(tuple, estimates.battery_savings(readings(spark, rows)).collect()))
    assert [row[0] for row in found] == ["H", "H2"]
    for got, wanted in zip(found, expected):
        assert got[1:] == pytest.approx(wanted[1:], abs=1e-3)


GOOD = '{"reading_id":"R%d","device_id":"DEV1","household_id":"HH1","interval_start_utc":"2026-03-01T00:00:00Z","value":%s,"unit":"kWh","ingested_at":"2026-03-02T00:00:00"}'
DAMAGED = [
    "", '{"reading_id":"R9","val', "[]", '{"value":1}{"value":2}', '{"value":1},{"value":2}', '{"value":"many"}', '{"value":{"kWh":1}}',
    '{"is_correction":"yes"}', '{"ingested_at":"yesterday"}', "null", '{"value":1} and more',
]


def test_change_feed_leads_from_one_state_to_the_next(spark, dims, scratch):
    devices, households = dims
    store = StoredCuration(spark, scratch, devices, households, tables=("intervals",))
    first = [line(1, "A"), line(2, "B", 2.0), line(3, "C", 3.0), line(4, None, 4.0)]
    second = [
        line(5, "A", 1.5, ingested="2026-03-03T00:00:00Z"), line(6, "B", 2.0, unit="MJ", ingested="2026-03-03T00:00:00Z"),
        line(7, "C", 3.0), line(8, "D", 5.0), line(9, "C", 9.0, ingested="2026-03-01T00:00:00Z"),
    ]
    store.apply(telemetry(spark, first), 1)
    store.apply(telemetry(spark, second), 2)
    store.compact()
    store.apply(telemetry(spark, []), 3)
    changes = store.interval_changes(2)
    assert rows_of(changes, ["change", "copies", "reading_id", "value"]) == [
        ("added", 1, "A", 1.5), ("added", 1, "D", 5.0), ("removed", 1, "A", 1.0), ("removed", 1, "B", 2.0),
    ]
    state = Counter(map(tuple, store.table("intervals", 1).collect()))
    for row in changes.collect():
        state[tuple(row[c] for c in INTERVAL_COLUMNS)] += row.copies if row.change == "added" else -row.copies
    assert +state == Counter(map(tuple, store.table("intervals", 2).collect()))
    assert store.interval_changes(3).count() == 0


@pytest.fixture
def plain_joins(spark):
    """Joins by shuffle alone, without adaptive execution."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_readings_of_frequent_households_are_spread(spark, dims, plain_joins):
    _, households = dims
    households = households.unionByName(households.withColumn("household_id", F.lit(None).cast("string")))
    frequent = F.when(F.col("id") % 3 == 0, "HH1").when(F.col("id") % 3 == 1, F.concat(F.lit("HH"), "id"))
    rows = spark.range(6000).select(
        F.concat(F.lit("R"), "id").alias("reading_id"), F.lit("DEV1").alias("device_id"),
        F.lit(START).alias("interval_start_utc"), frequent.alias("household_id"),
    )
    found = frequent_households(rows, share=0.1)
    assert set(found) == {"HH1", None}
    spread = enrich_households(rows, households, found)
    assert rows_of(spread) == rows_of(enrich_households(rows, households))
    tasks = spread.withColumn("task", F.spark_partition_id()).groupBy("household_id").agg(F.count_distinct("task").alias("tasks"))
    tasks = tasks.filter("tasks > 1")
    assert {row.household_id for row in tasks.collect()} == {"HH1", None}
