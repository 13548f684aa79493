"""Version resolution: which delivered line is the latest version of a reading.

Lines that share ``reading_id`` are versions of one reading (all null ids form
one group). The latest has the greatest ``ingested_at``; a null
``ingested_at`` is later than any instant; equal instants go to the greater
``ingest_seq`` (the later delivered line). ``is_correction`` is never
consulted.

Where only the winners' keys are needed, they are found with a grouped ``max``,
which Spark combines map-side before the shuffle. Where whole lines are needed,
they are shuffled once, by reading, and compared there. Lines without an id may
be many and are one group, so they are never brought together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.sources.schemas import TELEMETRY_COLUMNS

# The version key packs three orderings into one decimal(38,0) so that a hash
# aggregate can take its max: null ingested_at above every instant, then the
# instant in microseconds, then ingest_seq. Instants span less than 2**58
# microseconds either side of 1970, ingest_seq is a signed 64-bit value.
_INSTANT_SLOT_NULL = 2**60
_INSTANT_SLOT_SHIFT = 2**59
_SEQ_SPAN = 2**64
_SEQ_SHIFT = 2**63


def _dec(n: int) -> Column:
    return F.lit(n).cast("decimal(38,0)") if abs(n) < 2**63 else F.expr(f"CAST('{n}' AS DECIMAL(38,0))")


def ingested_rank(ingested_at: Column | str = "ingested_at") -> Column:
    """A long that orders ``ingested_at`` with null above every instant."""
    ingested_at = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    return F.when(ingested_at.isNull(), F.lit(_INSTANT_SLOT_NULL)).otherwise(
        F.unix_micros(ingested_at) + F.lit(_INSTANT_SLOT_SHIFT)
    )


def version_key(ingested_at: Column | str = "ingested_at", ingest_seq: Column | str = "ingest_seq") -> Column:
    """Decimal key whose maximum within a reading is its latest version."""
    seq = F.col(ingest_seq) if isinstance(ingest_seq, str) else ingest_seq
    return (
        ingested_rank(ingested_at).cast("decimal(38,0)") * _dec(_SEQ_SPAN)
        + (seq.cast("decimal(38,0)") + _dec(_SEQ_SHIFT))
    ).cast("decimal(38,0)")


def seq_of_key(key: Column) -> Column:
    """The ``ingest_seq`` packed in a version key."""
    return (F.pmod(key, _dec(_SEQ_SPAN)) - _dec(_SEQ_SHIFT)).cast("long")


def winning_lines(telemetry: DataFrame) -> DataFrame:
    """One row per reading group: ``reading_id`` and ``winning_ingest_seq``."""
    return telemetry.groupBy("reading_id").agg(
        seq_of_key(F.max(version_key())).alias("winning_ingest_seq")
    )


def flag_latest(telemetry: DataFrame, flag: str = "is_latest") -> DataFrame:
    """Every line with a boolean ``flag``: true for its reading's latest version; one shuffle of the lines.

    Lines without an id are compared with the latest of them where they are read.
    """
    newest_first = Window.partitionBy("reading_id").orderBy(ingested_rank().desc(), F.col("ingest_seq").desc())
    named = telemetry.filter("reading_id is not null").withColumn(flag, F.rank().over(newest_first) == 1)
    nameless = telemetry.filter("reading_id is null")
    newest = nameless.agg(F.max(version_key())).scalar()
    return named.unionByName(nameless.withColumn(flag, version_key() == newest))


def distinct_lines(telemetry: DataFrame) -> DataFrame:
    """Every line once, with a boolean ``is_latest``: true for its reading's latest version; one shuffle of the lines.

    Rows with the same ``ingest_seq`` are copies of one line. Lines without an id may be many, so they are dealt out
    by that number and compared with the latest of them.
    """
    nameless = F.col("reading_id").isNull()
    newest_first = Window.partitionBy("reading_id", F.when(nameless, F.col("ingest_seq"))).orderBy(
        ingested_rank().desc(), F.col("ingest_seq").desc()
    )
    newest = telemetry.filter(nameless).agg(F.max(version_key())).scalar()
    lines = telemetry.select(*TELEMETRY_COLUMNS).withColumn("_newer", F.lag("ingest_seq").over(newest_first))
    is_latest = F.when(nameless, version_key() == newest).otherwise(F.col("_newer").isNull())
    return lines.filter("_newer is null or _newer != ingest_seq").withColumn("is_latest", is_latest).drop("_newer")


def _version(columns: list[str]) -> Column:
    """A struct whose greatest value within a reading is its latest version, holding ``columns``."""
    others = [F.col(c) for c in columns if c not in ("ingest_seq", "reading_id")]
    return F.struct(ingested_rank().alias("_rank"), F.col("ingest_seq"), *others)


def latest_readings(telemetry: DataFrame, *more: str) -> DataFrame:
    """The latest version of each reading, all columns as delivered and those in ``more``; one shuffle of the lines.

    Lines are dealt out by reading before they are sorted, so that each task sorts a small part; sorting them
    where they are read would spill whole files to disk. Lines without an id are all versions of one reading and
    may be many, so they are combined where they are read.
    """
    columns = [*TELEMETRY_COLUMNS, *more]
    newest_first = Window.partitionBy("reading_id").orderBy(ingested_rank().desc(), F.col("ingest_seq").desc())
    named = telemetry.filter("reading_id is not null").select(*columns).repartition("reading_id")
    named = named.withColumn("_place", F.row_number().over(newest_first)).filter("_place = 1")
    nameless = telemetry.filter("reading_id is null").agg(F.max(_version(columns)).alias("_latest")).filter("_latest is not null")
    no_id = F.lit(None).cast("string").alias("reading_id")
    return named.select(*columns).unionByName(
        nameless.select(*[no_id if c == "reading_id" else F.col(f"_latest.{c}").alias(c) for c in columns])
    )


def reject_duplicates(telemetry: DataFrame) -> DataFrame:
    """Superseded versions: every line that is not its reading's latest."""
    winners = winning_lines(telemetry).select(F.col("winning_ingest_seq").alias("ingest_seq"))
    return (
        telemetry.join(winners, "ingest_seq", "left_anti")
        .select(*TELEMETRY_COLUMNS)
        .withColumn("rejected_reason", F.lit("duplicate reading_id"))
    )


def duplicate_groups(telemetry: DataFrame) -> DataFrame:
    """Every version of every reading delivered more than once.

    Adds ``version_count`` (lines in the group) and ``is_latest``.
    """
    groups = (
        telemetry.groupBy(F.col("reading_id").alias("_g_reading_id"))
        .agg(F.count(F.lit(1)).alias("version_count"), seq_of_key(F.max(version_key())).alias("_winner_seq"))
        .filter(F.col("version_count") > 1)
    )
    joined = telemetry.join(groups, F.col("reading_id").eqNullSafe(F.col("_g_reading_id")), "inner")
    return joined.select(
        *TELEMETRY_COLUMNS,
        F.col("version_count"),
        (F.col("ingest_seq") == F.col("_winner_seq")).alias("is_latest"),
    )


def reading_version_history(telemetry: DataFrame) -> DataFrame:
    """Per reading: versions, first and last arrival, any correction, winning line."""
    return telemetry.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.coalesce(F.bool_or(F.col("is_correction")), F.lit(False)).alias("any_correction"),
        seq_of_key(F.max(version_key())).alias("winning_ingest_seq"),
    )


def tie_broken_readings(telemetry: DataFrame) -> DataFrame:
    """Readings whose winner was decided only by delivery order.

    Two or more lines share the group's latest ``ingested_at`` (null counting
    as one value). Both steps aggregate, so no group is gathered in one task.
    """
    per_instant = telemetry.groupBy("reading_id", ingested_rank().alias("_rank")).agg(
        F.count(F.lit(1)).alias("_lines"), F.max("ingest_seq").alias("_max_seq")
    )
    return (
        per_instant.groupBy("reading_id")
        .agg(F.max_by(F.struct("_lines", "_max_seq"), F.col("_rank")).alias("_top"))
        .filter(F.col("_top._lines") >= 2)
        .select(
            "reading_id",
            F.col("_top._lines").cast("long").alias("tied"),
            F.col("_top._max_seq").alias("winning_ingest_seq"),
        )
    )


_COMPARED = ["device_id", "household_id", "interval_start_utc", "interval_end_utc", "metric", "value", "unit"]


def superseded_version_kinds(telemetry: DataFrame) -> DataFrame:
    """Each superseded line as an identical ``resend`` or a ``changed`` version.

    The compared columns must all be equal to the latest's, nulls equal and
    NaN equal to NaN (Spark's equality already treats NaN as equal to NaN).
    """
    latest = telemetry.groupBy(F.col("reading_id").alias("_id")).agg(F.max(_version(_COMPARED)).alias("_latest"))
    older = telemetry.join(latest, F.col("reading_id").eqNullSafe(F.col("_id"))).filter(
        F.col("ingest_seq") != F.col("_latest.ingest_seq")
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_latest.{c}")) for c in _COMPARED])
    return older.select(
        "ingest_seq",
        "reading_id",
        F.col("_latest.ingest_seq").alias("latest_ingest_seq"),
        F.when(same, F.lit("resend")).otherwise(F.lit("changed")).alias("kind"),
    )
