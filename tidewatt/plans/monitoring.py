"""Watching runs: the quality of each delivery as it arrived, and the accounts of a finished batch run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatt.functions.energy import is_missing, unit_is_known
from tidewatt.operators import validation as V
from tidewatt.operators.versions import ingested_rank
from tidewatt.plans import batch
from tidewatt.plans.curation import REJECT_KINDS


def delivery_quality(deliveries: list[DataFrame], devices: DataFrame, factor: float = 2.0) -> DataFrame:
    """Share of each delivery's lines set aside per reject kind, with an alert where it rose sharply.

    Lines are judged as they arrived: by all lines up to their own delivery, none later. At most one line a
    reading and delivery can be its latest version at that time. So each reading is first reduced to one
    row a delivery, and a running maximum over these few rows tells which of them were the latest.
    ``alert`` is true where the rate is above ``factor`` times that of the delivery before.
    """
    numbered = [lines.withColumn("delivery", F.lit(n).cast("long")) for n, lines in enumerate(deliveries, 1)]
    lines = reduce(DataFrame.unionByName, numbered)
    version = F.struct(ingested_rank().alias("rank"), "ingest_seq")
    best = lines.groupBy("reading_id", "delivery").agg(
        F.count("*").alias("lines"),
        F.max(F.struct(version.alias("version"), "device_id", "value", "unit")).alias("best"),
    )
    so_far = Window.partitionBy("reading_id").orderBy("delivery")  # a row a delivery
    judged = best.withColumn("is_latest", F.col("best.version") == F.max("best.version").over(so_far)).select(
        "delivery", "lines", "is_latest", "best.device_id", "best.value", "best.unit"
    )
    lookup = V.device_activity(devices).select(F.col("device_id").alias("_known"), F.col("active").alias("_active"))
    kind = (
        F.when(~F.col("is_latest"), F.lit("duplicates"))
        .when(~unit_is_known("unit"), F.lit("unknown_unit"))
        .when(F.col("_known").isNull(), F.lit("unknown_devices"))
        .when(~F.col("_active"), F.lit("inactive_devices"))
        .when(is_missing("value"), F.lit("missing_values"))
    )
    judged = judged.join(lookup, F.col("device_id") == F.col("_known"), "left").withColumn("kind", kind)
    others = F.sum(F.col("lines") - F.col("is_latest").cast("long"))
    counts = judged.groupBy("delivery").agg(
        F.sum("lines").alias("lines"),
        others.alias("duplicates"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in REJECT_KINDS if k != "duplicates"],
    )
    every = lines.sparkSession.range(1, len(deliveries) + 1).select(F.col("id").alias("delivery"))
    rates = (
        every.join(counts, "delivery", "left").fillna(0)
        .unpivot(["delivery", "lines"], REJECT_KINDS, "reject_kind", "rejected")
        .withColumn("reject_rate", F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines")).otherwise(0.0))
        .withColumn("previous_rate", F.lag("reject_rate").over(Window.partitionBy("reject_kind").orderBy("delivery")))
    )
    alert = F.coalesce(F.col("reject_rate") > F.col("previous_rate") * F.lit(float(factor)), F.lit(False))
    return rates.select("delivery", "reject_kind", "lines", "rejected", "reject_rate", "previous_rate", alert.alias("alert"))


def _repeats(dimension: DataFrame, *keys: str) -> DataFrame:
    return dimension.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")


def batch_accounts(
    spark: SparkSession, telemetry: DataFrame, devices: DataFrame, households: DataFrame, paths: batch.BatchOutputs
) -> DataFrame:
    """One row that says whether a finished run accounts for every input line.

    Input lines are counted in the input, all else in the tables that the run wrote. Every line must be a curated
    row or a reject of a removing kind. Where the dimensions list a key twice, curated rows repeat, and
    distinct readings are compared instead.
    """
    reading = F.col("reading_id")
    curated = batch.read_intervals(spark, paths).agg(
        F.count("*").alias("curated_rows"),
        (F.count_distinct(reading) + F.coalesce(F.max(reading.isNull().cast("long")), F.lit(0))).alias("curated_readings"),
    )
    removing = [kind for kind in REJECT_KINDS if kind != "missing_values"]
    rejects = batch.read_rejects(spark, paths).agg(*[F.count_if(F.col("reject_kind") == k).alias(k) for k in removing])
    repeated = _repeats(households, "household_id").select("_rows").unionByName(
        _repeats(devices, "device_id", "household_id").select("_rows")
    )
    counts = curated.select(
        telemetry.agg(F.count("*")).scalar().alias("input_lines"), "curated_rows", "curated_readings",
        *[rejects.select(kind).scalar().alias(kind) for kind in removing],
        (repeated.agg(F.count("*")).scalar() == 0).alias("keys_unique"),
    )
    kept = F.when(F.col("keys_unique"), F.col("curated_rows")).otherwise(F.col("curated_readings"))
    accounted = reduce(lambda total, kind: total + F.col(kind), removing, kept)
    return counts.withColumn("balanced", F.col("input_lines") == accounted)
