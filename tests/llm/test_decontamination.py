"""Benchmark leaks: tiles against a plain tiling, and planted items in documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from odd_rows import documents, odd_documents, with_clashes, words

from tidewatt.llm.decontamination import LEAST_TILE, find_leaks, tile


def plain_tiles(item: list, document: list) -> list[bool]:
    """Mark the longest free common run, the first of equal ones, until none is long enough."""
    marked, used = [False] * len(item), [False] * len(document)
    while True:
        best = (LEAST_TILE - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while (
                    i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n]
                    and not marked[i + n] and not used[j + n]
                ):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < LEAST_TILE:
            return marked
        marked[i : i + n], used[j : j + n] = [True] * n, [True] * n


@pytest.mark.parametrize("seed", range(25))
def test_tiles_equal_a_plain_tiling(seed):
    random_numbers = random.Random(seed)
    item = [random_numbers.randrange(2 + seed) for _ in range(30)]
    document = [random_numbers.randrange(2 + seed) for _ in range(20)]
    for _ in range(2):
        start = random_numbers.randrange(20)
        document[random_numbers.randrange(20) :][:0] = item[start : start + 10]
    document += item[15:25]
    found = tile(np.array(item, np.uint64), np.array(document, np.uint64))
    assert found.tolist() == plain_tiles(item, document)


def leaks(spark, rows: list[tuple], items: list[tuple]) -> dict[tuple, float]:
    benchmark = with_clashes(spark.createDataFrame(items, "item_id long, text string"))
    result = find_leaks(documents(spark, rows), benchmark).collect()
    return {(r["doc_id"], r["item_id"]): round(r["coverage"], 3) for r in result}


def test_planted_items(spark):
    item, other = words(1, 60), words(2, 40)
    around = lambda i, inner: " ".join([*words(i, 100), *inner, *words(-i, 100)])
    rows = [
        (1, around(10, item)),
        (2, around(11, [*item[40:], *item[20:40], *item[:20]])),  # in another order
        (3, around(12, [*item[:30], "some", "words", "between", *item[30:]]).upper()),
        (4, around(13, item[:30])),  # half of it only
        (5, around(14, sorted(item))),  # its words, but none of its passages
        (6, around(15, [*item, *other])),
        (7, around(16, [])),
        (8, " ".join(item[:45])),
        (9, " ".join([" ".join(item[:20])] * 3)),  # a third of it, three times
    ]
    found = leaks(spark, rows, [(100, " ".join(item)), (200, " ".join(other)), (300, " ".join(item))])
    whole = {(doc_id, item_id): 1.0 for doc_id in (1, 2, 3, 6) for item_id in (100, 300)}
    assert found == whole | {(6, 200): 1.0, (8, 100): 0.75, (8, 300): 0.75}


def test_short_items_are_found_as_whole_texts(spark):
    items = [(1, "Forty two"), (2, "yes"), (3, "one two three four"), (4, "forty TWO")]
    rows = [(1, " forty\ttwo\n"), (2, "forty two it is"), (3, "yes"), (4, "two forty"), (5, "one two three four"), (6, None), (7, "")]
    assert leaks(spark, rows, items) == {(1, 1): 1.0, (1, 4): 1.0, (3, 2): 1.0, (5, 3): 1.0}


def test_odd_rows_and_none(spark):
    items = [(1, None), (2, ""), (3, "too short"), (None, " ".join(words(5, 30))), (4, " ".join(words(1, 200_000, 100_000)[500:560]))]
    found = leaks(spark, [*odd_documents(), (1, " ".join(words(5, 30)))], items)
    assert found == {(1, None): 1.0, (9006, 4): 1.0}
    assert leaks(spark, [], items) == {}
    assert leaks(spark, odd_documents(), []) == {}
