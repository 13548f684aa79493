"""Rows that every corpus operator must bear: nulls, empty and long texts, repeats, clashing columns.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for columns of their own.
CLASHING = (
    "size", "group", "node", "component", "component_id", "other", "least", "band", "bands", "block", "words", "places",
    "position", "rank", "row", "copies", "target", "certain", "number", "part", "shard", "slot", "key", "doc_key",
    "text_key", "item", "item_id", "coverage", "of", "draw", "score", "digest", "url_host", "host", "path", "rule",
    "length", "vector", "is_query", "_id", "_row", "_copies", "_copy", "rejected_id", "count", "toxic", "kept",
)


def with_clashes(df: DataFrame) -> DataFrame:
    """The rows with one more column for each clashing name that they don't have themselves."""
    return df.withColumns({name: F.lit("clash") for name in CLASHING if name not in df.columns})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source) rows, with clashing columns."""
    rows = [(*row, "web")[:3] for row in rows]
    return with_clashes(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    random_numbers = random.Random(seed)
    return [f"w{random_numbers.randrange(vocabulary)}" for _ in range(count)]


def odd_documents() -> list[tuple[int | None, str | None]]:
    """Null, empty and blank texts, a null id, a repeated row, an id with two texts, and a long text."""
    long_text = " ".join(words(1, 200_000, 100_000))
    return [
        (9001, None), (9002, ""), (9003, " \t\r\n\x0b\x0c"), (None, "no id here at all"), (None, None),
        (9004, "one row that is there twice"), (9004, "one row that is there twice"),
        (9005, "an id with two texts"), (9005, "the other text of this id"),
        (9006, long_text), (9007, "Ünïcode ẞ 漢字 🙂 words"), (9008, "x" * 3_000_000),
    ]
