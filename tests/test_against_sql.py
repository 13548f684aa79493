"""Curated outputs equal plain SQL statements of the same rules, on real and odd extracts."""

from __future__ import annotations

import os

import pytest

from conftest import rows_of
from tidewatt import queries as Q
from tidewatt.plans import curation, summaries
from tidewatt.sources.tables import read_table, read_telemetry

FOLDERS = ["sf0.001", "odd"]


def _folder(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def _published(spark, path):
    """The lines of each run: one delivery more each time."""
    lines = None
    for name in Q.DELIVERIES:
        delivery = read_telemetry(spark, path, name)
        lines = delivery if lines is None else lines.unionByName(delivery)
        yield lines


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_rejects_equal_full_rebuilds(spark, data_root, folder):
    """Rejects after two later deliveries equal a build over all; each is dated by the run that gave it its kind."""
    path = _folder(data_root, folder)
    devices, dated = read_table(spark, path, "devices"), {}
    for lines, run_at in zip(_published(spark, path), Q.RUN_INSTANTS, strict=True):
        rejects = curation.rejected_records(lines, devices, run_at)
        kinds = {r.ingest_seq: r for r in rejects.select("ingest_seq", "reject_kind").collect()}
        dated = {
            seq: dated[seq] if seq in dated and dated[seq][0] == r.reject_kind else (r.reject_kind, run_at.replace(tzinfo=None))
            for seq, r in kinds.items()
        }
    found = Q.incremental_rejected_records(spark, path)
    assert {r.ingest_seq: (r.reject_kind, r.rejected_at) for r in found.collect()} == dated
    assert rows_of(found.drop("rejected_at")) == rows_of(rejects.drop("rejected_at"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_history_holds_what_each_run_published(spark, data_root, folder):
    path = _folder(data_root, folder)
    devices, households = read_table(spark, path, "devices"), read_table(spark, path, "households")
    history = Q.published_summary_history(spark, path)
    for run, lines in enumerate(_published(spark, path), 1):
        published = summaries.daily_summary(curation.interval_dataset(lines, devices, households))
        stood = history.filter((history.from_run <= run) & (history.to_run.isNull() | (history.to_run >= run)))
        assert rows_of(stood, published.columns) == rows_of(published)
