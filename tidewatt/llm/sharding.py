"""Sharding by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays together. Groups enter shards in order of size,
each into the shard with the least room that still holds it; the smallest capacity at which all
groups fit makes the shards nearly equal in bytes. Groups of equal size are placed together, as a run,
so the packing works on distinct sizes: a corpus of any length has few of them, at most the square
root of twice its bytes. Spark then numbers the groups of each size and deals them to the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, saved

SHARDS = 16
FREQUENT = 4096
PARTS = 256
STRETCH_ROWS = 5000
BROADCAST_RUNS = 1_000_000


class RoomTree:
    """Shards ordered by free room: a two-level B-tree, its leaves split when they grow long."""

    LEAF = 256

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.largest: list[tuple[int, int]] = [(0, 0)]

    def add(self, room: int, shard: int) -> None:
        at = min(bisect_left(self.largest, (room, shard)), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = leaf[:half], leaf[half:]
            self.largest[at : at + 1] = leaf[half - 1], leaf[-1]
        else:
            self.largest[at] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least `size`."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.leaves) or not self.leaves[at]:
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[at] = leaf[-1]
        elif len(self.leaves) > 1:
            del self.leaves[at], self.largest[at]
        else:
            self.largest[at] = (0, 0)
        return found


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Runs of equal items as (size, shard, items), from (size, items) pairs by decreasing size.

    Each item goes to the shard with the least room that holds it, or opens a new one. The shard that takes
    an item is then the tightest for the next one of that size too, so it takes as many as it has room for.
    """
    tree, placed, opened = RoomTree(), [], 0
    for size, left in sizes:
        while left:
            room, shard = tree.take_tightest(size) or (capacity, opened)
            opened += shard == opened
            taken = min(left, room // size)
            placed.append((size, shard, taken))
            tree.add(room - taken * size, shard)
            left -= taken
    return placed


def pack(counts: dict[int, int], shards: int) -> list[tuple[int, int, int]]:
    """Runs of the items in `counts` (size to items) at the smallest capacity that needs no more than `shards`.

    The capacity is found to within a thousandth of what one shard may lack in the end.
    """
    sizes = sorted(counts.items(), reverse=True)
    if not sizes:
        return []
    low = max(sizes[0][0], -(-sum(size * items for size, items in sizes) // shards))
    high, best = 2 * low, best_fit_decreasing(sizes, 2 * low)
    while high - low > low // (1000 * shards):
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle)
        if max(shard for _, shard, _ in tried) < shards:
            high, best = middle, tried
        else:
            low = middle + 1
    return best


def numbered(rows: DataFrame, count: int, key: str, name: str, *order: str) -> DataFrame:
    """Rows numbered from 0 within each `key`, in stretches, so that no task numbers all rows of a key."""
    stretches = F.lit(max(1, count // STRETCH_ROWS))
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64(*order, F.lit(1)), stretches))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, "stretch").count().select(
        key, "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy(key, "stretch").orderBy(*order)) - 1
    rows = rows.withColumn("within", within).join(offsets, [key, "stretch"])
    return rows.withColumn(name, F.col("offset") + F.col("within")).drop("stretch", "offset", "within")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard from 0 to `shards` - 1 and a slot in it for every document.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none), text_crc32, law
    (``bytes``: shards are as equal in size as their groups allow), shard, slot (0, 1, 2 ... in each
    shard) and grown_shard, which this law leaves null. Equal texts share a shard unless they are more
    than a shard's equal part of all bytes; then they are split evenly. An empty table gives an empty
    result; if there are fewer groups than shards, some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        documents.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ),
        "shard-sizes",
    )
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    groups = saved(rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies")), "shard-groups")

    # Rows of frequent texts are spread over parts. There are fewer than FREQUENT + `shards` such texts, since
    # each has more than that part of all rows or bytes. Those too large for one shard are packed part by part.
    is_large = F.col("bytes") > (total or 0) // shards
    is_frequent = (F.col("copies") > 1) & (is_large | (F.col("copies") * FREQUENT > count))
    frequent = groups.filter(is_frequent).select("group", is_large.alias("large")).collect()
    large = F.col("group").isin([r["group"] for r in frequent if r["large"]])
    spread = F.col("group").isin([r["group"] for r in frequent])
    rows = rows.withColumn("part", F.when(spread, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(F.lit(0).cast("long")))
    every_part = F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))
    whole = groups.filter(~large).select("group", "bytes", F.when(spread, every_part).otherwise(F.array(F.lit(0).cast("long"))).alias("parts"))
    pieces = rows.filter(large).groupBy("group", "part").agg(F.sum("size").alias("bytes"))
    items = saved(whole.unionByName(pieces.select("group", "bytes", F.array("part").alias("parts"))), "shard-items")

    # The driver packs sizes, not items: texts have few distinct sizes, however many there are.
    runs, taken = [], Counter()
    for size, shard, number in pack(dict(map(tuple, items.groupBy("bytes").count().collect())), shards):
        runs.append((size, taken[size], taken[size] + number, shard))
        taken[size] += number
    placed = rows.sparkSession.createDataFrame(runs, "bytes long, start long, end long, shard int")
    if len(runs) <= BROADCAST_RUNS:
        placed = F.broadcast(placed)
    homes = (
        numbered(items, items.count(), "bytes", "number", "group", "parts")
        .join(placed, "bytes").filter("number >= start and number < end")
        .select("group", F.explode("parts").alias("part"), "shard")
    )
    return numbered(rows.join(homes, ["group", "part"]), count, "shard", "slot", "doc_id", "group").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot."""
    return shard_documents(corpus_table(spark, folder, "documents"))
