"""Reading the platform extracts stored as Parquet tables in one folder.

A folder holds ``households``, ``devices``, ``telemetry`` and, when present,
``telemetry_updates`` and ``telemetry_lines``, each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatt.functions.instants import require_parsed, try_parse_instant
from tidewatt.sources.schemas import INSTANT_COLUMNS, TELEMETRY_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def typed_telemetry(raw: DataFrame) -> DataFrame:
    """Telemetry lines with instants parsed and every column in declared type.

    Instants given as text are parsed (offset honoured, none meaning UTC);
    a text ``value`` such as ``"0.319"`` is read as its number, and text that is
    not a number fails the job. Columns the
    input lacks are added as nulls, so partial frames can be typed too.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    text_instants = [c for c in INSTANT_COLUMNS if c in fields and isinstance(fields[c], T.StringType)]
    if text_instants:
        # Parse once in its own projection, so that the failure check and the
        # value share one parse instead of each repeating it.
        raw = raw.select(
            *[c for c in raw.columns if c not in text_instants],
            *[F.col(c).alias(f"_text_{c}") for c in text_instants],
            *[try_parse_instant(c).alias(c) for c in text_instants],
        )
    out = []
    for name in TELEMETRY_COLUMNS:
        if name not in fields:
            kind = {
                "ingest_seq": "long",
                "value": "double",
                "is_correction": "boolean",
            }.get(name, "timestamp" if name in INSTANT_COLUMNS else "string")
            out.append(F.lit(None).cast(kind).alias(name))
        elif name in text_instants:
            out.append(require_parsed(f"_text_{name}", name, name).alias(name))
        elif name == "value" and not isinstance(fields[name], T.DoubleType):
            number = F.col(name).try_cast("double")
            out.append(require_parsed(name, number, name).alias(name))
        elif name == "ingest_seq":
            out.append(F.col(name).cast("long").alias(name))
        elif name == "is_correction":
            out.append(F.col(name).cast("boolean").alias(name))
        else:
            out.append(F.col(name).cast(T.StringType()).alias(name)
                       if not isinstance(fields[name], (T.StringType, T.DoubleType, T.TimestampType))
                       else F.col(name))
    return raw.select(*out)


def read_telemetry(spark: SparkSession, folder: str, name: str = "telemetry") -> DataFrame:
    return typed_telemetry(read_table(spark, folder, name))


def read_combined_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The original delivery and the later one as a single set of lines."""
    return read_telemetry(spark, folder).unionByName(read_telemetry(spark, folder, "telemetry_updates"))
