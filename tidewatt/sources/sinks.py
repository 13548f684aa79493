"""Writing curated outputs, and the folders jobs write into.

A dataset is a folder of versions. Each write makes a new version, and readers take the newest one
that Spark has marked as finished. So a stopped write changes nothing for readers, and a finished one
replaces the dataset at once. Versions of earlier runs stay until their owner removes them.
Partitioned outputs can also be rewritten one partition at a time, leaving the others untouched.

Text outputs keep every value: null, empty text, quotes, backslashes and line breaks all differ, and
no value spans lines, so large files can still be split between tasks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatt.sources.schemas import INTERVAL, REJECTS

# Instants in text outputs carry an explicit offset, so they read back as the same instant.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder of its own; a cluster
    session must name one that every executor can reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidewatt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run's outputs."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for a dataset's next version."""
    numbers = [int(name.split("-")[1]) for name in list_names(spark, path) if name.startswith("version-")]
    return f"{path.rstrip('/')}/version-{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of a dataset's newest finished version."""
    for name in sorted(list_names(spark, path), reverse=True):
        if name.startswith("version-") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no finished version of {path}")


def _escaped(text: Column) -> Column:
    """Text without line breaks: a backslash begins each of the marks \\\\, \\n and \\r."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _unescaped(text: Column) -> Column:
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    parts = F.transform(F.split(text, r"\\\\"), breaks)
    return F.when(text.contains("\\"), F.array_join(parts, "\\")).otherwise(text)


def _each_text(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


# No escaped text equals the mark of null. Quotes in a value are doubled.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TEXT_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _write_csv(df: DataFrame, path: str, *partitions: str) -> None:
    writer = _each_text(df, _escaped).write.options(**CSV_OPTIONS)
    writer.partitionBy(*partitions).csv(new_version(df.sparkSession, path))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST")
    return _each_text(reader.csv(current_version(spark, path)).select(*schema.fieldNames()), _unescaped)


def write_interval_csv(intervals: DataFrame, path: str) -> None:
    """Curated rows as headed CSV, replacing the dataset."""
    _write_csv(intervals.select(*INTERVAL.fieldNames()), path)


def read_interval_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path, INTERVAL)


def write_rejects_by_kind(rejects: DataFrame, path: str) -> None:
    """The audit table as headed CSV, one sub-folder per reject kind, replacing the dataset."""
    _write_csv(rejects.select(*REJECTS.fieldNames()), path, "reject_kind")


def read_rejects_by_kind(spark: SparkSession, path: str) -> DataFrame:
    """The audit table back from its kind folders; ``reject_kind`` comes from the folder name."""
    return _read_csv(spark, path, REJECTS)


def write_dataset(df: DataFrame, path: str, column: str | None = None) -> None:
    """Replace a dataset, partitioned by ``column`` if given (nulls get their own partition).

    Rows are gathered by partition first: small partitions get one file, large ones are split.
    """
    if column is None:
        df.write.parquet(new_version(df.sparkSession, path))
    else:
        df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(new_version(df.sparkSession, path))


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only those partitions of the current version that ``df`` has rows for."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(current_version(df.sparkSession, path))


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dataset's current version, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(current_version(spark, path)).select(*schema.fieldNames())


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; none if there is no such folder."""
    hadoop_path, fs = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders they wrote in the same run."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this run made with ``work_folder``."""
    if not path.startswith(shared_folder(spark) + "/"):
        raise ValueError(f"not a work folder of this session: {path}")
    remove_folder(spark, path)
