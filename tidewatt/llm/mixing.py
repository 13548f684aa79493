"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. The ratio of target to size says how often each of its
documents is wanted: the whole part are certain copies, the fraction is the mean chance of one more.
A document's own chance grows with a power of its size, `LEAN`, so that very short texts don't crowd
out full ones. For the additional copy, documents rank by the odds of a random number divided by the
odds of their chance (Pareto order sampling). In this order each is taken if the room left to the
source's target, in words, still holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatt.llm.tables import WORD, corpus_table, saved, uniform

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 20_011
LEAN = 0.5
MOST_CHANCE = 0.999
# A source's documents are ranked in groups of about so many, and only one group at a time document by document.
GROUP_ROWS = 4096
SALTS = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row a source: its size, weight and target in words.

    Sources in code point order, null last, take the weights in turn and share the words of all
    documents by weight. A target ends at `most` times its source's size; what is above is shared
    again by weight among the others. That is a common level: target = min(weight * level, most * size).
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows"),
        F.sum(F.pow("size", F.lit(1 + LEAN))).alias("leaning"),
    )
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*map(F.lit, weights))
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("ceiling") / F.col("weight"), "position")
    earlier, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("position", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(turn, F.col("position") % len(weights)).cast("double"))
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("weight") * F.col("level") <= F.col("ceiling"), F.col("level"))).over(everything))
        .withColumn("target", F.least("ceiling", F.col("weight") * F.coalesce("level", F.lit(0.0))))
        .select("source", "position", "source_size", "source_rows", "leaning", "target")
    )


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def pareto_rank(draw: Column, chance: Column, mean_chance: Column) -> Column:
    """A number from 0 to 1 that orders documents by the odds of `draw` divided by those of `chance`.

    The constant odds of `mean_chance` leave the order as it is; with them the ranks of a source spread
    evenly over the whole range.
    """
    ratio = _odds(draw) / _odds(chance) * _odds(mean_chance)
    return ratio / (1 + ratio)


def _stretches(ranked: DataFrame, rooms: DataFrame) -> DataFrame:
    """Which documents fit if each is taken, in the order of `at`, that the room left still holds.

    Returns stretches of each source's order: documents after `start` and before `stop` (null: no
    bound) are taken if their size is at most `room`. A stretch stops at the first document that its
    earlier ones leave too little room for. The next one goes on from there with the room left, so
    it has no use for longer documents, and the last one reaches the end of the source.
    """
    spark, kind = ranked.sparkSession, ranked.schema["at"].dataType.simpleString()
    schema = f"position int, room double, start {kind}, stop {kind}"
    earlier = Window.partitionBy("position").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("position").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    done, open_ends = [], [(r["position"], r["room"], None) for r in rooms.collect()]
    while open_ends:
        ends = spark.createDataFrame(open_ends, f"position int, room double, start {kind}")
        fitting = ranked.join(F.broadcast(ends), "position").filter(
            (F.col("size") <= F.col("room")) & (F.col("start").isNull() | (F.col("at") > F.col("start")))
        )
        edges = (
            fitting.groupBy("position", "group").agg(F.sum("size").alias("words"), F.max("room").alias("room"))
            .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .filter("before <= room and before + words > room")
            .select("position", "group", "before")
        )
        stops = (
            fitting.join(F.broadcast(edges), ["position", "group"])
            .withColumn("used", F.col("before") + F.sum("size").over(upto))
            .filter("used > room")
            .groupBy("position").agg(F.min(F.struct("at", (F.col("room") - F.col("used") + F.col("size")).alias("left"))).alias("stop"))
        )
        found = {r["position"]: r["stop"] for r in stops.collect()}
        done += [(position, room, start, found[position]["at"] if position in found else None) for position, room, start in open_ends]
        open_ends = [(position, stop["left"], stop["at"]) for position, stop in found.items() if stop["left"] >= 1]
    return spark.createDataFrame(done, schema)


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, source, size (words of the text, 0 for null), source_size, target, copies and
    taken (size * copies), one row for each input row. No document is taken more than `most` times.
    The draw depends on doc_id and seed alone, so reruns agree; repeated ids are told apart by
    their text. Documents without words take no room. A source falls short of its target only by
    less than any document that it could still take. An empty table gives an empty result.
    """
    sizes = saved(
        documents.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("row"),
            uniform(seed, F.col("doc_id"), F.col("text")).alias("draw"),
            F.monotonically_increasing_id().alias("nth"),  # tells repeated rows apart, which are alike otherwise
        ),
        "mix-sizes",
    )
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = saved(
        source_targets(sizes, weights, most)
        .withColumn("certain", F.floor(wanted))
        .withColumn("chance", wanted - F.col("certain"))
        .withColumn("groups", F.ceil(F.col("source_rows") / GROUP_ROWS)),
        "mix-sources",
    )
    # A source may hold a large share of all rows: both sides of the join also carry a salt.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    spread = sources.withColumnRenamed("source", "of").withColumn("of_salt", salts)
    salt = F.pmod(F.xxhash64("doc_id", "row"), F.lit(SALTS))
    # Chances add up to the words wanted: their mean, weighted by size, is the source's chance.
    leaned = F.col("chance") * F.pow("size", F.lit(LEAN)) * F.col("source_size") / F.col("leaning")
    own_chance = F.when(F.col("size") > 0, F.least(leaned, F.lit(MOST_CHANCE))).otherwise(F.least("chance", F.lit(MOST_CHANCE)))
    placed = saved(
        sizes.join(spread, F.col("source").eqNullSafe(F.col("of")) & (salt == F.col("of_salt")))
        .withColumn("rank", F.when(F.col("chance") > 0, pareto_rank(F.col("draw"), own_chance, F.least("chance", F.lit(MOST_CHANCE)))))
        .withColumn("at", F.struct("rank", "doc_id", "row", "nth"))
        .withColumn("group", F.floor(F.col("rank") * F.col("groups")))
        .select("doc_id", "row", "source", "size", "source_size", "target", "certain", "chance", "position", "group", "at"),
        "mix-ranked",
    )
    room = (F.col("target") - F.col("certain") * F.col("source_size")).alias("room")
    stretches = _stretches(placed.filter("chance > 0").select("position", "group", "at", "size"), sources.filter("chance > 0").select("position", room))
    stretches = stretches.groupBy(F.col("position").alias("of")).agg(F.collect_list(F.struct("start", "stop", "room")).alias("stretches"))
    # Documents without words fit anywhere; the first stretch alone says whether they are drawn.
    fits = F.exists("stretches", lambda s: (
        (s["start"].isNull() | ((F.col("at") > s["start"]) & (F.col("size") > 0)))
        & (s["stop"].isNull() | (F.col("at") < s["stop"])) & (F.col("size") <= s["room"])
    ))
    copies = F.col("certain") + F.when(fits, 1).otherwise(0)
    return (
        placed.join(F.broadcast(stretches), F.col("position") == F.col("of"), "left")
        .withColumn("copies", copies)
        .select("doc_id", "row", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, with all their columns."""
    copies = mix(documents, weights, most).groupBy("doc_id", "row").agg(F.max("copies").alias("copies"))
    copies = copies.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    same = documents["doc_id"].eqNullSafe(copies["doc_id"]) & (F.xxhash64(documents["text"]) == copies["row"])
    return documents.join(copies, same).select(*(documents[name] for name in documents.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The standing mix of all documents: words taken of each."""
    return mix(corpus_table(spark, folder, "documents")).drop("row")
