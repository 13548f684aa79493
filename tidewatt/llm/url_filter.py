"""Exact allow and block lists for page addresses, held in a cascade of Bloom filters.

A rule is a host followed by the start of a path (``example.org/es/``). It fits its host and all
subdomains when the address's path starts with the rule's path; the longest fitting rule wins.
For each length of host and path that rules have, an address has one key it could be listed
under. Those keys, over all pages, are the key universe.

The first filter of a cascade encodes the listed keys. The second encodes the keys of the universe
that the first accepts by mistake, the third the listed keys that the second accepts, and so on
until no mistake is left. Within the universe, the filters then answer exactly, without a join.
The first filter's error rate is the share of listed keys in the universe, so the mistakes are
about as many as the listed keys, and all filters together take some 1.5 * log2(universe / listed)
bits a listed key however many pages there are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, lower_ascii, saved

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def key_shapes(rules: list[str]) -> list[tuple[int, int]]:
    """The numbers of host labels and path characters that rules have."""
    parts = [rule.partition("/") for rule in rules]
    return sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in parts})


def _bits(key: Column, size: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]


class Filter:
    """One Bloom filter over the column `key`, as an array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, error: float, level: int):
        self.level, self.hashes = level, max(1, round(-math.log2(error)))
        self.size = 64 * math.ceil(max(1, count) * self.hashes / math.log(2) / 64)
        position = F.explode(F.array(*_bits(F.col("key"), self.size, self.hashes, level)))
        one = F.lit(1).cast("long")
        words = (
            keys.select(position.alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", one, (F.col("bit") % 64).cast("int"))).alias("bits"))
            .collect()
        )
        found = {row["word"]: row["bits"] for row in words}
        self.words = ",".join(str(found.get(i, 0)) for i in range(self.size // 64))

    def accepts(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
            for bit in _bits(key, self.size, self.hashes, self.level)
        ]
        return reduce(lambda a, b: a & b, tests)


class Cascade:
    """Exact membership in `listed` for every key of `universe` (both with a column `key`)."""

    def __init__(self, listed: DataFrame, universe: DataFrame, universe_size: int):
        self.filters: list[Filter] = []
        inside, count = listed.distinct(), listed.distinct().count()
        outside, error = None, min(0.5, count / max(1, universe_size))
        while count:
            level = Filter(inside, count, error, len(self.filters))
            self.filters.append(level)
            if outside is None:
                outside = universe.filter(level.accepts(F.col("key"))).distinct().join(inside, "key", "left_anti")
            else:
                outside = outside.filter(level.accepts(F.col("key")))
            outside, error = saved(outside, "filter-mistakes"), 0.5
            inside, outside, count = outside, inside, outside.count()

    def holds(self, key: Column) -> Column:
        return reduce(lambda later, level: level.accepts(key) & ~later, reversed(self.filters), F.lit(False))


def judge_urls(pages: DataFrame, rules: dict[str, str], otherwise: str = "allow") -> DataFrame:
    """Host, path, fitting rule and verdict of each page's url.

    `rules` gives a verdict, ``allow`` or ``block``, for each rule. An address that no rule fits gets
    `otherwise` and a null rule; so does a null url or one without ``://``, whose host and path are
    empty. Repeated pages are judged alike. Without rules or pages, the result is as expected: all
    `otherwise`, or no rows.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = [
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
        for labels, length in key_shapes(list(rules))
    ]
    if not keys:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    spark = pages.sparkSession
    universe = pages.select(F.explode(F.array(*keys)).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    lists = {
        verdict: Cascade(
            spark.createDataFrame([(rule,) for rule, v in rules.items() if v == verdict], "key string"), universe, size
        )
        for verdict in sorted(set(rules.values()))
    }

    def listed(key: Column) -> Column:
        return F.coalesce(
            *(
                F.when(cascade.holds(key), F.struct(F.length(key).alias("n"), key.alias("rule"), F.lit(v).alias("verdict")))
                for v, cascade in lists.items()
            )
        )

    best = F.array_max(F.array(*map(listed, keys)))
    return pages.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the standing allow and block rules."""
    return judge_urls(corpus_table(spark, folder, "pages"), RULES)
