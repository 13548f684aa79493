"""Outputs are replaced whole, text survives CSV, sums are exact, and faulty input fails the job.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidewatt.functions.energy import energy_total, exact_sum
from tidewatt.sources import sinks
from tidewatt.sources.schemas import INTERVAL, REJECTS

ODD_TEXTS = [None, "", " ", "\\", "\\N", "\\\\n", "\\n", "a\nb", "a\r\nb\\", '"', 'a,"b"\\', "\\\n", " padded ", "Ōtaki"]


def with_texts(spark, schema, column):
    """One row for each odd text in `column`, other columns null."""
    rows = [{**dict.fromkeys(schema.fieldNames()), column: text, "value": 0.1} for text in ODD_TEXTS]
    return spark.createDataFrame([tuple(row.values()) for row in rows], schema)


@pytest.mark.parametrize("column", ["reading_id", "region", "unit"])
def test_interval_csv_keeps_every_text(spark, scratch, column):
    rows = with_texts(spark, INTERVAL, column)
    sinks.write_interval_csv(rows, f"{scratch}/csv")
    assert rows_of(sinks.read_interval_csv(spark, f"{scratch}/csv")) == rows_of(rows)


def test_rejects_csv_keeps_every_text(spark, scratch):
    rows = with_texts(spark, REJECTS, "device_id").withColumn("reject_kind", F.lit("duplicates"))
    sinks.write_rejects_by_kind(rows, f"{scratch}/csv")
    assert rows_of(sinks.read_rejects_by_kind(spark, f"{scratch}/csv")) == rows_of(rows)


def test_a_stopped_write_leaves_the_earlier_version(spark, scratch):
    path, schema = f"{scratch}/data", "n long"
    sinks.write_dataset(spark.range(100).toDF("n"), path)
    failing = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error("stop").cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        sinks.write_dataset(failing.toDF("n"), path)
    read = spark.read.schema(schema).parquet
    assert read(sinks.current_version(spark, path)).count() == 100
    sinks.write_dataset(spark.range(7).toDF("n"), path)
    assert read(sinks.current_version(spark, path)).count() == 7


def test_a_dataset_without_a_finished_version(spark, scratch):
    with pytest.raises(FileNotFoundError):
        sinks.current_version(spark, f"{scratch}/none")


@pytest.mark.parametrize(
    "values, total",
    [([0.0050000004], 0.01), ([0.1] * 10, 1.0), ([1e15, 0.3, -1e15], 0.3), ([None], None), ([None, 0.125], 0.12)],
)
def test_energy_totals(spark, values, total):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert rows.agg(energy_total("v")).first()[0] == total


def test_sums_do_not_depend_on_order(spark):
    for values in itertools.permutations([0.5, 1e20, -1e20, 2e10]):
        rows = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1)
        assert rows.agg(exact_sum("v")).first()[0] == 2e10 + 0.5


def test_infinite_values_and_values_beyond_decimals(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]

    assert total(1.0, float("inf")) == float("inf")
    assert total(1e300, 0.5, -1e300) == 0.5
    assert total(9e20, 9e20) == 1.8e21
