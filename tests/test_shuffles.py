"""Steps over whole telemetry lines shuffle them no more often than needed, however many there are.

All readings below are made up for these tests.
"""

from __future__ import annotations

import contextlib
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from test_rules import TELEMETRY_DDL, line
from test_streaming import _dims
from tidewatt.functions.energy import exact_sum
from tidewatt.functions.instants import local_date
from tidewatt.operators import versions
from tidewatt.plans.stored_curation import StoredCuration, _Update, is_packed, packed
from tidewatt.sources.tables import typed_telemetry


@pytest.fixture
def lines(spark, scratch):
    """Lines of a file, as many as if none could be sent to every task."""
    rows = [line(1, "A"), line(2, "A", ingested="2026-03-09T00:00:00Z"), line(3, None), line(4, None), line(5, "B")]
    typed_telemetry(spark.createDataFrame(rows, TELEMETRY_DDL)).write.parquet(os.path.join(scratch, "lines"))
    return spark.read.parquet(os.path.join(scratch, "lines"))


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_lines_are_flagged_without_a_join(spark, lines):
    flagged = versions.flag_latest(lines)
    assert {r.ingest_seq: r.is_latest for r in flagged.collect()} == {1: False, 2: True, 3: False, 4: True, 5: True}
    assert "Join" not in _plan(flagged)


def test_few_stored_rows_are_found_without_shuffling_the_others(spark, lines, scratch):
    update = _Update(StoredCuration(spark, os.path.join(scratch, "out"), *_dims(spark)), 1)
    many = spark.range(10**9).select(F.col("id").alias("ingest_seq")).filter("ingest_seq in (2, 5)")
    found = update.pick("wanted", lines, many)
    assert sorted(r.ingest_seq for r in found.collect()) == [2, 5]
    assert "BroadcastHashJoin" in _plan(found) and "hashpartitioning" not in _plan(found)


@pytest.fixture
def plans(monkeypatch):
    """The plan by which each folder of an update was last written."""
    noted, write = {}, _Update.write

    def note(self, name, df):
        noted[name] = _plan(df)
        return write(self, name, df)

    monkeypatch.setattr(_Update, "write", note)
    return noted


def test_curated_rows_are_stored_where_they_are_judged(spark, lines, scratch, plans):
    store = StoredCuration(spark, os.path.join(scratch, "out"), *_dims(spark))
    store.apply(lines, 1)
    assert "report_date" in plans["intervals"] and "hashpartitioning(report_date" not in plans["intervals"]
    # These numbers lie between those stored; whole lines are compared by number only if some are known.
    more = [line(0, "C"), line(6, "D")]
    store.apply(typed_telemetry(spark.createDataFrame(more, TELEMETRY_DDL)), 2)
    assert store.table("latest").count() == 5
    assert "known" in plans


def test_first_rejects_are_stored_without_shuffling_lines_again(spark, lines, scratch, plans):
    store = StoredCuration(spark, os.path.join(scratch, "out"), *_dims(spark))
    store.apply(lines.unionByName(lines.filter("ingest_seq in (1, 2, 3, 4)")), 1)  # copies of a line are one line
    assert "Exchange" not in plans["rejects"] and "Join" not in plans["rejects"]
    assert plans["rejects"].count("FileScan") == 1
    assert sorted(r.ingest_seq for r in store.table("rejects").collect()) == [1, 3]
    assert sorted(r.ingest_seq for r in store.table("latest").collect()) == [2, 4, 5]


def test_many_line_numbers_are_kept_in_few_rows(spark):
    numbers = spark.range(-1000, 100_000).select(F.col("id").alias("ingest_seq"))
    wanted = packed(numbers.filter("ingest_seq % 3 = 0"))
    assert wanted.count() <= 101_000 / 64 + 2
    found = numbers.join(wanted, is_packed(wanted), "left_semi")
    assert found.filter("ingest_seq % 3 != 0").isEmpty() and found.count() == numbers.filter("ingest_seq % 3 = 0").count()


def test_later_registry_replaces_rows_by_device(spark, lines, scratch, plans):
    devices, households = _dims(spark)
    store = StoredCuration(spark, os.path.join(scratch, "out"), devices, households)
    store.apply(lines, 1)
    store.apply_registry(devices.withColumn("status", F.lit("inactive")), 2)
    assert "changed" in plans and "replaced" not in plans
    assert store.table("intervals").isEmpty() and store.table("latest").count() == 3
    kinds = {r.ingest_seq: r.reject_kind for r in store.table("rejects").collect()}
    assert kinds == {1: "duplicates", 3: "duplicates", 2: "inactive_devices", 4: "inactive_devices", 5: "inactive_devices"}
    assert {(r.change, r.copies) for r in store.interval_changes(2).collect()} == {("removed", 1)}


def test_local_dates_do_not_look_up_the_zone_for_each_row(spark):
    instants = spark.sql("SELECT explode(array('2026-04-04T10:59:59Z', '2026-04-04T11:00:00Z', '1969-12-31T11:59:59Z', null)) AS t")
    dates = instants.select(local_date(F.col("t").cast("timestamp"), "Pacific/Auckland").alias("day"))
    assert [str(r.day) for r in dates.collect()] == ["2026-04-04", "2026-04-05", "1969-12-31", "None"]
    assert "convert_timezone" not in _plan(dates)


def test_values_of_few_decimals_are_added_as_whole_numbers(spark):
    values = [0.1, 0.2, -0.000001, 900.0, 900.000001, 1 / 3, 1e-9, 123456789.125, 5e12, -0.0, None]
    total = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v").alias("total"))
    assert total.first().total == float(sum(Decimal(repr(v)) for v in values if v is not None))
    assert "bigint" in total.select("total")._jdf.queryExecution().analyzed().toString()
