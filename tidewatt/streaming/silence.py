"""Alerts while an active device is silent, kept current as telemetry lines stream in.

The stream is aggregated to when each device was first and last heard in every stretch of `hours`. Two
instants within a stretch are never further apart than that, so silences lie between stretches. Late lines
change their own stretch, and with it any alert that they end, split or remove. Spark keeps the stretches
in its state store, one small row for each device and stretch however many lines arrive, and recovers them
and the stream's progress from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatt.operators.validation import device_activity
from tidewatt.sources import sinks

ALERTS = (
    T.StructType().add("device_id", "string").add("silent_from", "timestamp").add("heard_again", "timestamp")
)


def heard_stretches(lines: DataFrame, hours: int) -> DataFrame:
    """When each device was first and last heard in each stretch of `hours`, and the latest arrival of any line.

    A device is heard when the platform receives a line from it. Corrections are not the device's own, and
    lines without ``ingested_at`` tell nothing.
    """
    own = F.when(~F.coalesce("is_correction", F.lit(False)), F.col("ingested_at"))
    return lines.groupBy("device_id", F.window("ingested_at", f"{hours} hours")).agg(
        F.min(own).alias("first"), F.max(own).alias("last"), F.max("ingested_at").alias("arrived")
    )


def silences(stretches: DataFrame, devices: DataFrame, hours: int) -> DataFrame:
    """Silences of more than `hours` of active devices: ``silent_from`` and ``heard_again``, null while it lasts.

    A silence that lasts is measured up to the latest arrival of any line. Devices never heard have none.
    """
    active = device_activity(devices).filter("active").select("device_id")
    heard = stretches.filter("first is not null").join(active, "device_id", "left_semi")
    following = Window.partitionBy("device_id").orderBy("first")  # a row for each stretch, not for each line
    until = F.coalesce("heard_again", stretches.agg(F.max("arrived")).scalar())
    return (
        heard.select("device_id", F.col("last").alias("silent_from"), F.lead("first").over(following).alias("heard_again"))
        .filter(until > F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours)))
    )


def start(
    lines: DataFrame, devices: DataFrame, output: str, checkpoint: str, hours: int = 6, trigger: dict | None = None
) -> StreamingQuery:
    """Publish all alerts as a new version of the dataset `output` after each micro-batch of the stream `lines`."""

    def publish(stretches: DataFrame, _: int) -> None:
        stretches = stretches.persist()
        sinks.write_dataset(silences(stretches, devices, hours), output)
        stretches.unpersist()

    return (
        heard_stretches(lines, hours).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
