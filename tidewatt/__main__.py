"""Command line for the batch job: ``spark-submit -m tidewatt`` or ``python -m tidewatt``.

    python -m tidewatt --households h.csv --devices d.json --telemetry t.jsonl --output out/ \
        [--zone Pacific/Auckland] [--run-at 2026-05-10T00:00:00Z]

Writes ``interval_cleaned``, ``daily_summary`` and ``rejects`` under the output
folder, replacing an earlier run's outputs. Session settings (master, shuffle
partitions, ``spark.checkpoint.dir``) come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from tidewatt import DEFAULT_ZONE
from tidewatt.plans import batch


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewatt", description="Curate household energy telemetry.")
    parser.add_argument("--households", required=True, help="headed CSV file or folder")
    parser.add_argument("--devices", required=True, help="JSON array file or folder")
    parser.add_argument("--telemetry", required=True, help="JSON Lines file or folder, lines in arrival order")
    parser.add_argument("--output", required=True, help="folder for the three outputs")
    parser.add_argument("--zone", default=DEFAULT_ZONE, help="time zone of the report dates")
    parser.add_argument("--run-at", default=None, help="ISO-8601 run instant stamped on rejects (default: now)")
    args = parser.parse_args(argv)

    run_at = dt.datetime.fromisoformat(args.run_at.replace("Z", "+00:00")) if args.run_at else None
    spark = SparkSession.builder.appName("tidewatt-batch").getOrCreate()
    summary = batch.run_batch(spark, args.households, args.devices, args.telemetry, args.output, args.zone, run_at)
    paths = batch.output_paths(args.output)
    print(f"daily summary rows: {summary.count()}")
    print(f"wrote {paths.intervals}, {paths.summary}, {paths.rejects}")


if __name__ == "__main__":
    main()
