"""Curated tables kept in a folder and brought up to date row by row.

An update writes only rows that are new or changed, as small files of its own:

* ``updates/<update>/latest``     readings whose latest version changed, with how it was judged; where a first
  delivery's rejects are kept, also its superseded lines, which readers leave out
* ``updates/<update>/replaced``   the lines whose earlier rows these replace, by ``ingest_seq``, 64 to a row
* ``updates/<update>/changed``    for a later registry instead: the devices whose readings' earlier rows these replace
* ``updates/<update>/intervals``  the curated rows of those readings
* ``updates/<update>/rejects``    lines set aside for the first time, or now for another reason
* ``updates/<update>/summary``    household-days whose figures changed, also those that ended
* ``manifests/<update>``          the folders that make up each table; written last

Readers take the newest finished manifest and leave out every row that a later update replaced. So an
update that stopped midway is invisible, one that is already published is not applied again, and each
published state can still be read. ``compact`` merges the pieces once there are many.

A superseded version never becomes the latest again. An update therefore needs the stored latest
versions of its readings only, not their whole history. The stored summary is its own history: each
row stands until a later update writes the same household-day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatt import DEFAULT_ZONE
from tidewatt.functions.energy import METER_UNITS, Units, to_kwh, unit_is_known
from tidewatt.functions.instants import local_date
from tidewatt.operators import versions
from tidewatt.operators.enrich import frequent_households
from tidewatt.plans import curation, summaries
from tidewatt.sources import sinks
from tidewatt.sources.schemas import DAILY_SUMMARY, INTERVAL, REJECTS, TELEMETRY_COLUMNS
from tidewatt.sources.tables import typed_telemetry

TABLES = ("intervals", "rejects", "summary")
HOUSEHOLD_DAY = ["household_id", "local_date"]
MEASURES = ["total_consumption_kwh", "record_count", "unique_devices"]
NOT_SUPERSEDED = "not (reject_kind <=> 'duplicates')"


def _with(schema: T.StructType, more: str) -> T.StructType:
    return T.StructType([*schema.fields, *T.StructType.fromDDL(more).fields])


def changed_devices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of devices (``device_id``) whose registry rows differ between two registries, in any column or number."""

    def digest(registry: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*[F.col(c) for c in sorted(registry.columns)])
        return registry.groupBy(F.col("device_id").cast("string").alias("device_id")).agg(
            F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)"))).alias(name)
        )

    both = digest(before, "_before").join(digest(after, "_after"), "device_id", "full_outer")
    return both.filter(~F.col("_before").eqNullSafe(F.col("_after"))).select("device_id")


BLOCK, BIT = "shiftright(ingest_seq, 6)", "shiftleft(1L, CAST(ingest_seq & 63 AS INT))"


def packed(lines: DataFrame) -> DataFrame:
    """The ``ingest_seq`` of lines, 64 consecutive ones to a row: their ``block``, and in ``bits`` one bit for each.

    Even many numbers then stay few and small enough to be sent to the rows that are looked for.
    """
    blocks = lines.groupBy(F.expr(BLOCK).alias("block")).agg(F.bit_or(F.expr(BIT)).alias("bits"))
    return blocks.sortWithinPartitions("block")


def is_packed(numbers: DataFrame) -> Column:
    """Join condition: a row's ``ingest_seq`` is among packed ``numbers``."""
    return (F.expr(BLOCK) == numbers["block"]) & (F.expr(BIT).bitwiseAND(numbers["bits"]) != 0)


class StoredCuration:
    """The curated tables ``intervals``, ``rejects``, ``summary`` and ``latest`` in the folder ``output``.

    ``tables`` names those to keep besides ``latest``; a summary needs the intervals.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        devices: DataFrame,
        households: DataFrame,
        zone: str = DEFAULT_ZONE,
        run_at: dt.datetime | None = None,
        tables: tuple[str, ...] = TABLES,
    ) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self.devices = devices
        self.households = households
        self.zone = zone
        self.run_at = run_at
        self.tables = tables
        lines = typed_telemetry(spark.createDataFrame([], "ingest_seq long")).schema
        self.schemas = {
            "latest": _with(lines, "value_kwh double, reject_kind string, was_missing boolean, since long"),
            "replaced": T.StructType.fromDDL("block long, bits long, since long"),
            "changed": T.StructType.fromDDL("device_id string, since long"),
            "intervals": _with(INTERVAL, "ingest_seq long, since long"),
            "rejects": _with(REJECTS, "since long"),
            "summary": _with(DAILY_SUMMARY, "ended boolean, previous long, since long"),
            "devices": devices.schema,
            "units": T.StructType.fromDDL("unit string, factor double, divisor double, padded boolean"),
        }
        self.public = {"latest": lines, "intervals": INTERVAL, "rejects": REJECTS, "summary": DAILY_SUMMARY}
        self._known: dict[str, list[tuple[str, str]]] = {}

    # -- manifests --------------------------------------------------------------------------

    def _manifests(self, newest: bool = True) -> dict[int, str]:
        """The finished manifest of each published update; where it was compacted, the newest or the first."""
        root = f"{self.output}/manifests"
        names = [n for n in sinks.list_names(self.spark, root) if sinks.path_exists(self.spark, f"{root}/{n}/_SUCCESS")]
        by_age = sorted(names, key=lambda name: int(name.rsplit("-", 2)[1]), reverse=not newest)
        return {int(name.rsplit("-", 2)[0]): f"{root}/{name}" for name in by_age}

    def updates(self) -> list[int]:
        """Ids of the published updates, oldest first."""
        return sorted(self._manifests())

    def _pieces(self, update: int | None = None) -> list[tuple[str, str]]:
        """Table and folder of each piece that makes up the state after ``update`` (default: the newest)."""
        manifests = self._manifests()
        published = [u for u in manifests if update is None or u <= update]
        if not published:
            return []
        return self._pieces_at(manifests[max(published)])

    def _pieces_at(self, path: str) -> list[tuple[str, str]]:
        """The pieces that a manifest names."""
        if path not in self._known:
            rows = self.spark.read.schema("name string, folder string").json(path).collect()  # a few rows an update
            self._known[path] = [tuple(row) for row in rows]
        return self._known[path]

    def _publish(self, update: int, pieces: list[tuple[str, str]]) -> None:
        generation = len(sinks.list_names(self.spark, f"{self.output}/manifests"))
        path = f"{self.output}/manifests/{update}-{generation}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(pieces, "name string, folder string").coalesce(1).write.json(path)

    # -- reading ----------------------------------------------------------------------------

    def _read(self, pieces: list[tuple[str, str]], name: str) -> DataFrame:
        folders = [f"{self.output}/{folder}" for table, folder in pieces if table == name]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        rows = self.spark.read.schema(self.schemas[name]).parquet(*folders)
        return rows.filter(NOT_SUPERSEDED) if name == "latest" else rows

    def _live(self, pieces: list[tuple[str, str]], name: str, rows: DataFrame | None = None) -> DataFrame:
        """A table's rows, or those in ``rows``, that no later update replaced."""
        rows = self._read(pieces, name) if rows is None else rows
        if name == "summary":
            if sum(table == name for table, _ in pieces) > 1:
                newest = F.max(F.struct("since", "ended", *MEASURES)).alias("_newest")
                rows = rows.groupBy(*HOUSEHOLD_DAY).agg(newest).select(*HOUSEHOLD_DAY, "_newest.*")
            return rows.filter("not ended")
        kinds = {table for table, _ in pieces}
        if "replaced" in kinds:
            replaced = self._read(pieces, "replaced")
            rows = rows.join(replaced, is_packed(replaced) & (rows["since"] < replaced["since"]), "left_anti")
        if "changed" in kinds:
            changed = self._read(pieces, "changed")
            later = (rows["device_id"] == changed["device_id"]) & (rows["since"] < changed["since"])
            if name == "rejects":  # superseded lines are so whatever the registry says
                later = later & F.expr(NOT_SUPERSEDED)
            rows = rows.join(changed, later, "left_anti")
        return rows

    def table(self, name: str, update: int | None = None) -> DataFrame:
        """A table as the newest update published it, or as ``update`` did; empty before any."""
        return self._live(self._pieces(update), name).select(*self.public[name].fieldNames())

    def summary_history(self) -> DataFrame:
        """Every version of each household-day's figures: the first and last update (``from_run``, ``to_run``) that
        published it; ``to_run`` is null while it stands."""
        following = Window.partitionBy(*HOUSEHOLD_DAY).orderBy("since")  # a row an update at most
        rows = self._read(self._pieces(), "summary").withColumn("to_run", F.lead("previous").over(following))
        return rows.filter("not ended").select(*HOUSEHOLD_DAY, F.col("since").alias("from_run"), "to_run", *MEASURES)

    def interval_changes(self, update: int) -> DataFrame:
        """What an update changed in the curated rows: ``change`` ('added' or 'removed'), ``copies`` and the row.

        It reads the rows that the update wrote and replaced, not the two states. Rows written anew without a
        difference are left out. The first update adds everything.
        """
        earlier = [u for u in self.updates() if u < update]
        before = self._pieces(earlier[-1]) if earlier else []
        own = [piece for piece in self._pieces_at(self._manifests(newest=False)[update]) if piece not in before]
        gone = self._live(before, "intervals")
        if any(table == "changed" for table, _ in own):
            gone = gone.join(self._read(own, "changed"), "device_id", "left_semi")
        else:
            replaced = self._read(own, "replaced")
            gone = gone.join(replaced, is_packed(replaced), "left_semi")
        columns = self.public["intervals"].fieldNames()
        rows = self._read(own, "intervals").select(*columns, F.lit(1).alias("_more")).unionByName(
            gone.select(*columns, F.lit(-1).alias("_more"))
        )
        more = F.col("_more")
        changed = rows.groupBy(*columns).agg(F.sum("_more").alias("_more")).filter(more != 0)
        return changed.select(F.when(more > 0, "added").otherwise("removed").alias("change"), F.abs(more).alias("copies"), *columns)

    def registry(self, update: int | None = None) -> DataFrame:
        """The device registry that the tables follow."""
        pieces = self._pieces(update)
        stored = [piece for piece in pieces if piece[0] == "devices"]
        return self._read(stored[-1:], "devices") if stored else self.devices

    def units(self, update: int | None = None) -> Units:
        """The units that the tables accept."""
        stored = [piece for piece in self._pieces(update) if piece[0] == "units"]
        if not stored:
            return METER_UNITS
        rows = self._read(stored[-1:], "units").orderBy("unit").collect()  # a handful of units
        return Units(tuple((r["unit"], r["factor"], r["divisor"]) for r in rows), any(r["padded"] for r in rows))

    # -- updating ---------------------------------------------------------------------------

    def apply(self, delivery: DataFrame, update: int, run_at: dt.datetime | Column | None = None) -> None:
        """Publish the tables after a delivery of lines; nothing happens if ``update`` is published already.

        A line is known by its ``ingest_seq``: one that is delivered again is the same line.
        """
        if update in self._manifests():
            return
        pieces, writer = self._pieces(update), _Update(self, update)
        delivery = delivery.select(*TELEMETRY_COLUMNS)
        old = judged = None
        if pieces:
            delivery = writer.write("received", delivery)
            delivery = self._unknown(delivery, pieces, writer)
            stored = self._read(pieces, "latest")
            reading = F.xxhash64("reading_id").alias("_reading")  # equal for few others, which then change nothing
            named = stored.select(reading, "ingest_seq").join(delivery.select(reading).distinct(), "_reading", "left_semi")
            old = writer.pick("touched", stored, named)
            old = writer.write("earlier", self._live(pieces, "latest", old).drop("since"))
            contenders = delivery.withColumn("known", F.lit(False)).unionByName(
                old.select(*TELEMETRY_COLUMNS, F.lit(True).alias("known"))
            )
            changed = versions.latest_readings(contenders, "known").filter("not known").drop("known")
        elif "rejects" in self.tables:
            changed = versions.distinct_lines(delivery)
        else:
            changed = versions.latest_readings(delivery)
        lines = writer.write_latest(changed, self.registry(update), self.units(update))
        latest = lines.filter(NOT_SUPERSEDED)
        if old is not None:
            ids = latest.select(F.col("reading_id").alias("_id"))
            old = old.join(ids, old["reading_id"].eqNullSafe(ids["_id"]), "left_semi")
        if "rejects" in self.tables:
            judged = lines.drop("since")
        if "rejects" in self.tables and old is not None:
            losers = delivery.unionByName(old.select(*TELEMETRY_COLUMNS))
            lost = losers.select("ingest_seq").join(latest.select("ingest_seq"), "ingest_seq", "left_anti")
            superseded = writer.pick("superseded", losers, lost).select(*TELEMETRY_COLUMNS).dropDuplicates(["ingest_seq"])
            judged = judged.unionByName(superseded.withColumns({
                "value_kwh": F.lit(None).cast("double"), "reject_kind": F.lit("duplicates"), "was_missing": F.lit(False),
            }))
        writer.finish(pieces, latest, old, judged, self.run_at if run_at is None else run_at)

    def _unknown(self, delivery: DataFrame, pieces: list[tuple[str, str]], writer: _Update) -> DataFrame:
        """The delivered lines that were not delivered before."""
        first, last = delivery.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
        if first is None:
            return delivery
        stored = self._read(pieces, "latest").select("ingest_seq").union(self._read(pieces, "rejects").select("ingest_seq"))
        stored = stored.filter(F.col("ingest_seq").between(F.lit(first), F.lit(last)))
        if not stored.take(1):  # as a rule: later lines have a greater number
            return delivery
        known = writer.write("known", delivery.select("ingest_seq").join(stored, "ingest_seq", "left_semi"))
        return delivery.join(known, "ingest_seq", "left_anti").select(*TELEMETRY_COLUMNS)

    def apply_registry(self, devices: DataFrame, update: int, run_at: dt.datetime | Column | None = None) -> None:
        """Publish the tables after a later device registry; it applies to all readings, earlier ones too.

        Only readings of devices whose registry rows differ are judged and written anew. Nothing happens if
        none differs, or if ``update`` is published already.
        """
        if update in self._manifests():
            return
        pieces, writer = self._pieces(update), _Update(self, update)
        devices = devices.select(*self.devices.columns)
        changed = writer.write("changed", changed_devices(self.registry(update), devices))
        if not changed.take(1):
            return
        devices = writer.write("devices", devices)
        old = writer.write("earlier", self._live(pieces, "latest").join(changed, "device_id", "left_semi").drop("since"))
        latest = writer.write_latest(old.select(*TELEMETRY_COLUMNS), devices, self.units(update))
        writer.finish(pieces, latest, old, None, self.run_at if run_at is None else run_at)

    def apply_units(self, units: Units, update: int, run_at: dt.datetime | Column | None = None) -> None:
        """Publish the tables after a change of the accepted units; it applies to all readings, earlier ones too.

        Only readings that the change accepts, rejects or converts otherwise are judged and written anew: those
        once rejected for their unit come back, or fall to a later check. Superseded versions stay superseded.
        Nothing happens if the units are accepted already, or if ``update`` is published already.
        """
        before = self.units(update)
        units = Units(tuple(sorted(units.to_kwh)), units.padded)
        if update in self._manifests() or units == Units(tuple(sorted(before.to_kwh)), before.padded):
            return
        pieces, writer = self._pieces(update), _Update(self, update)
        rows = [(*unit, units.padded) for unit in units.to_kwh]
        writer.write("units", self.spark.createDataFrame(rows, self.schemas["units"]).coalesce(1))
        same = unit_is_known("unit", before) == unit_is_known("unit", units)
        same = same & to_kwh(F.lit(1.0), "unit", before).eqNullSafe(to_kwh(F.lit(1.0), "unit", units))
        old = writer.write("earlier", self._live(pieces, "latest").filter(~same).drop("since"))
        latest = writer.write_latest(old.select(*TELEMETRY_COLUMNS), self.registry(update), units)
        writer.finish(pieces, latest, old, None, self.run_at if run_at is None else run_at)

    def compact(self) -> None:
        """Merge the pieces of the newest state, so that readers need not leave out replaced rows any more."""
        pieces, update = self._pieces(), max(self._manifests())
        writer = _Update(self, update)
        for name in ("latest", *(t for t in self.tables if t != "summary")):
            writer.write(name, self._live(pieces, name).withColumn("since", F.lit(update).cast("long")))
        self._publish(update, [p for p in pieces if p[0] in ("summary", "devices", "units")] + writer.pieces)


class _Update:
    """Writes one update's pieces."""

    def __init__(self, store: StoredCuration, update: int) -> None:
        self.store, self.update = store, update
        self.folder = f"updates/{update}-{uuid.uuid4().hex[:8]}"
        self.pieces: list[tuple[str, str]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to a folder of this update and read them back; those of a table become its piece."""
        folder, schema = f"{self.folder}/{name}", self.store.schemas.get(name)
        if schema is not None:
            if "since" in schema.fieldNames():
                df = df.withColumn("since", F.lit(self.update).cast("long"))
            df = df.select(*schema.fieldNames())
            self.pieces.append((name, folder))
        df.write.parquet(f"{self.store.output}/{folder}", compression="zstd")
        return self.store.spark.read.schema(df.schema).parquet(f"{self.store.output}/{folder}")

    def pick(self, name: str, rows: DataFrame, wanted: DataFrame) -> DataFrame:
        """The ``rows`` whose ``ingest_seq`` is in ``wanted``.

        The numbers are written first, packed. Spark then knows how many they are, and sends them to the rows instead
        of shuffling whole rows to them.
        """
        numbers = self.write(name, packed(wanted))
        return rows.join(numbers, is_packed(numbers), "left_semi")

    def write_latest(self, latest: DataFrame, devices: DataFrame, units: Units) -> DataFrame:
        """The readings' latest versions with how they are judged; also superseded lines, where ``is_latest`` tells them."""
        if self.store.tables:
            flagged = latest if "is_latest" in latest.columns else latest.withColumn("is_latest", F.lit(True))
            judged = curation.judge(flagged, devices, units)
        else:
            nothing = F.lit(None)
            judged = latest.withColumns(
                {"value_kwh": nothing.cast("double"), "reject_kind": nothing.cast("string"), "was_missing": nothing.cast("boolean")}
            )
        return self.write("latest", judged)

    def finish(
        self, pieces: list[tuple[str, str]], latest: DataFrame, old: DataFrame | None, judged: DataFrame | None,
        run_at: dt.datetime | Column | None,
    ) -> None:
        """Write the other tables' rows and publish. ``old`` are the latest versions that ``latest`` replaces, ``judged`` a
        delivery's lines and those it supersedes; without them, ``latest`` are stored lines judged again."""
        store = self.store
        own = any(name == "devices" for name, _ in self.pieces)
        if old is not None and not own:
            self.write("replaced", packed(old))
        if "rejects" in store.tables:
            self.write("rejects", self._rejects(pieces, latest, judged, run_at))
        if "intervals" in store.tables:
            devices = store._read(self.pieces, "devices") if own else store.registry(self.update)
            frequent = frequent_households(curation.kept_lines(latest))
            new = curation.interval_dataset_from_classified(
                latest, devices, store.households, store.zone, "ingest_seq", frequent=frequent
            )
            # Sorted files let a day's rows be found by their own statistics.
            self.write("intervals", new.sortWithinPartitions("report_date"))
        if "summary" in store.tables:
            self.write("summary", self._summary(pieces, latest, old))
        renewed = {name for name, _ in self.pieces} & {"devices", "units"}
        kept = [piece for piece in pieces if piece[0] not in renewed]
        store._publish(self.update, kept + self.pieces)

    def _rejects(
        self, pieces: list[tuple[str, str]], latest: DataFrame, judged: DataFrame | None, run_at: dt.datetime | Column | None
    ) -> DataFrame:
        if judged is not None:
            return curation.rejected_records_from_classified(judged, run_at)
        # The same lines, judged again: those that keep their kind keep the instant at which they took it.
        earlier = self.store._live(pieces, "rejects").select("ingest_seq", "reject_kind", F.col("rejected_at").alias("_earlier"))
        rejects = curation.rejected_records_from_classified(latest, run_at).join(earlier, ["ingest_seq", "reject_kind"], "left")
        return rejects.withColumn("rejected_at", F.coalesce("_earlier", "rejected_at"))

    def _summary(self, pieces: list[tuple[str, str]], latest: DataFrame, old: DataFrame | None) -> DataFrame:
        """Household-days of changed readings whose figures are no longer those stored."""
        store = self.store
        published = store._live(pieces + self.pieces, "intervals")
        if old is None:
            return summaries.daily_summary(published).withColumns(
                {"ended": F.lit(False), "previous": F.lit(None).cast("long")}
            )
        kept = latest.select(*old.columns).unionByName(old).filter("reject_kind is null and household_id is not null")
        days = kept.select("household_id", local_date("interval_start_utc", store.zone).alias("local_date")).distinct()
        days = self.write("days", days.filter("local_date is not null"))
        first, last = days.agg(F.min("local_date"), F.max("local_date")).first()
        published = published.filter(F.col("report_date").between(F.lit(first), F.lit(last)))
        on_day = (published["household_id"] == days["household_id"]) & (published["report_date"] == days["local_date"])
        after = summaries.daily_summary(published.join(days, on_day, "left_semi")).withColumn("_after", F.lit(True))
        before = store._live(pieces, "summary").join(days, HOUSEHOLD_DAY, "left_semi").select(
            *HOUSEHOLD_DAY, *[F.col(m).alias(f"_{m}") for m in MEASURES], F.lit(True).alias("_before")
        )
        both = after.join(before, HOUSEHOLD_DAY, "full_outer")
        same = F.col("_after").eqNullSafe(F.col("_before"))
        for m in MEASURES:
            same = same & F.col(m).eqNullSafe(F.col(f"_{m}"))
        previous = max(u for u in store.updates() if u < self.update)
        return both.filter(~same).withColumns(
            {"ended": F.col("_after").isNull(), "previous": F.lit(previous).cast("long")}
        )
