"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.llm.tables import saved


def _with_least(links: DataFrame) -> DataFrame:
    """Each link with the least of its first node's neighbours and that node."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The least node (`component`) that each linked `node` can reach.

    `links` has two columns of long ids; direction, repeats, loops and nulls don't matter. Every step
    joins a node's links to one least neighbour, so no node's neighbours are gathered in one place.
    """
    a, b = map(F.col, links.columns)
    links = saved(
        links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links"
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.bit_xor(F.xxhash64("other", "node"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct()
            )
        seen = state
        both = links.union(links.select("other", "node"))
        large = _with_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _with_least(large)
        links = saved(
            small.filter("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", "least")).distinct(),
            "links",
        )
