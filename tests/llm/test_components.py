"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from tidewatt.llm.components import connected_components


def reachable(links: list[tuple]) -> dict[int, int]:
    """The least node that each node reaches, by repeated relabelling."""
    links = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


CHAIN = [(i, i + 1) for i in range(40)]
STAR = [(100, i) for i in range(200)]
RANDOM = [tuple(random.Random(i).sample(range(300), 2)) for i in range(180)]
ODD = [(5, 5), (None, 1), (2, None), (7, 3), (3, 7), (7, 3), (-4, 3)]


@pytest.mark.parametrize("links", [CHAIN, STAR, RANDOM, ODD, [], [(1, 1)]], ids=["chain", "star", "random", "odd", "none", "loop"])
def test_least_reachable_node(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component"] for row in found} == reachable(links)
