"""Alerts on silent devices; all readings are made up for these tests."""

from __future__ import annotations

import os

from conftest import rows_of, sql_rows
from test_rules import TELEMETRY_DDL, line
from tidewatt.plans.reference_sql import SILENCE_ALERTS_SQL
from tidewatt.sources import sinks
from tidewatt.sources.tables import read_table, read_telemetry
from tidewatt.streaming import curation_stream, silence


def test_late_lines_end_split_and_remove_alerts(spark, scratch):
    devices = spark.createDataFrame(
        [("A", "active"), ("A", "retired"), ("B", "active"), ("C", "Active"), ("D", "active")], "device_id string, status string"
    )
    day = "2026-03-02T"
    batches = [
        [line(1, "1", device="A", ingested=f"{day}00:00:00Z"), line(2, "2", device="B", ingested=f"{day}00:00:00Z"),
         line(3, "3", device="C", ingested=f"{day}00:00:00Z"), line(4, "4", device="B", ingested=f"{day}06:00:00Z"),
         line(5, "5", device=None, ingested=f"{day}12:00:00.5Z")],
        # A is heard again after 20 hours; corrections and lines without an instant don't count.
        [line(6, "6", device="A", ingested=f"{day}20:00:00Z"), line(7, "7", device="B", ingested=None),
         line(8, "8", device="B", ingested=f"{day}09:00:00Z", corr=True)],
        # Late lines: A's silence is split in two, one of them of six hours exactly; B's ends.
        [line(9, "9", device="A", ingested=f"{day}14:00:00Z"), line(10, "10", device="B", ingested=f"{day}19:00:00+00:00")],
    ]
    source, output = os.path.join(scratch, "source"), os.path.join(scratch, "alerts")
    checkpoint, found = os.path.join(scratch, "checkpoint"), []
    for rows in batches:
        spark.createDataFrame(rows, TELEMETRY_DDL).coalesce(1).write.mode("append").parquet(source)
        silence.start(curation_stream.read_line_stream(spark, source), devices, output, checkpoint).awaitTermination()
        alerts = sinks.read_dataset(spark, output, silence.ALERTS).collect()
        found.append({(r.device_id, r.silent_from.hour, r.heard_again and r.heard_again.hour) for r in alerts})
    assert found == [
        {("A", 0, None), ("B", 6, None)},
        {("A", 0, 20), ("B", 6, None)},
        {("A", 0, 14), ("B", 6, 19)},
    ]


def test_alerts_equal_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    alerts = silence.silences(silence.heard_stretches(read_telemetry(spark, folder), 6), read_table(spark, folder, "devices"), 6)
    assert rows_of(alerts) == sql_rows(folder, SILENCE_ALERTS_SQL, alerts.columns)
