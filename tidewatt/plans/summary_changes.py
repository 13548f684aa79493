"""Comparing the daily summary before and after a later delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.plans import summaries


def changed_household_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Household-days whose summary row was added, removed or changed between two summaries."""
    b = before.select(
        "household_id",
        "local_date",
        F.col("total_consumption_kwh").alias("before_kwh"),
        F.col("record_count").alias("before_count"),
        F.col("unique_devices").alias("_before_devices"),
        F.lit(True).alias("_in_before"),
    )
    a = after.select(
        "household_id",
        "local_date",
        F.col("total_consumption_kwh").alias("after_kwh"),
        F.col("record_count").alias("after_count"),
        F.col("unique_devices").alias("_after_devices"),
        F.lit(True).alias("_in_after"),
    )
    joined = b.join(a, ["household_id", "local_date"], "full_outer")
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("added"))
        .when(F.col("_in_after").isNull(), F.lit("removed"))
        .when(
            ~F.col("before_kwh").eqNullSafe(F.col("after_kwh"))
            | ~F.col("before_count").eqNullSafe(F.col("after_count"))
            | ~F.col("_before_devices").eqNullSafe(F.col("_after_devices")),
            F.lit("changed"),
        )
    )
    return joined.select(
        "household_id",
        "local_date",
        change.alias("change"),
        "before_kwh",
        "after_kwh",
        "before_count",
        "after_count",
    ).filter(F.col("change").isNotNull())


def correction_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per local date: summed daily totals before and after a delivery, and the change."""

    def per_date(summary: DataFrame, name: str) -> DataFrame:
        return summary.groupBy("local_date").agg(
            summaries.round_energy(summaries.exact_sum("total_consumption_kwh")).alias(name)
        )

    joined = per_date(before, "before_kwh").join(per_date(after, "after_kwh"), "local_date", "full_outer")
    before_kwh = F.coalesce(F.col("before_kwh"), F.lit(0.0))
    after_kwh = F.coalesce(F.col("after_kwh"), F.lit(0.0))
    return joined.select(
        "local_date",
        before_kwh.alias("before_kwh"),
        after_kwh.alias("after_kwh"),
        summaries.round_energy(after_kwh - before_kwh).alias("delta_kwh"),
    )
