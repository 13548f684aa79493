"""Keeping the curated tables current while telemetry lines stream in.

Lines are read with Structured Streaming from a folder of telemetry files.
Each micro-batch is one update of the stored tables, applied with
``foreachBatch`` by the same code as a batch delivery (``plans.stored_curation``),
so a streamed result always equals a batch build over the same lines.

State lives in the store's folder, never in executor memory. A micro-batch that
Spark repeats after a stop is either published already, and then skipped, or was
never visible. Every stored version of each touched reading is reconsidered, so
a correction of any age replaces the version it supersedes; no watermark drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewatt.plans.stored_curation import StoredCuration
from tidewatt.sources.tables import typed_telemetry


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Typed telemetry lines streamed from the Parquet files of ``folder``."""
    schema = spark.read.parquet(folder).schema
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    return typed_telemetry(raw)


def start(
    lines: DataFrame,
    store: StoredCuration,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start maintaining ``store`` from the streaming frame ``lines``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (``{"availableNow": True}``
    by default, which processes what is there and stops).
    """
    return (
        lines.writeStream.foreachBatch(store.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
