"""Largest inner products against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest
from odd_rows import with_clashes
from pyspark.sql import functions as F

from tidewatt.llm import vector_search
from tidewatt.llm.vector_search import largest_products


def expected(rows: list[tuple], k: int) -> list[tuple]:
    good = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, own in good:
        if query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(own, other, strict=False)), i) for i, other in good if i != query]
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, rows: list[tuple], k: int = 5) -> list[tuple]:
    vectors = with_clashes(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    return sorted(tuple(row) for row in largest_products(vectors, F.col("vec_id") % 5 == 0, k).collect())


def whole_vectors(count: int, width: int, seed: int = 1) -> list[tuple]:
    """Vectors of whole numbers and very different lengths: scores are exact, and many are equal."""
    random_numbers = random.Random(seed)
    return [(i, [float(random_numbers.randint(-3, 3) * (1 + i % 7)) for _ in range(width)]) for i in range(count)]


@pytest.mark.parametrize(("count", "width", "k"), [(600, 12, 5), (600, 3, 9), (300, 1, 4), (4, 8, 5)])
def test_equals_scoring_every_pair(spark, monkeypatch, count, width, k):
    monkeypatch.setattr(vector_search, "LONGEST", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rows = whole_vectors(count, width)
    assert found(spark, rows, k) == expected(rows, k)


def test_odd_vectors(spark):
    odd = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 0.0], [0.0, 0.0], [1.0], [1e150, -1e150], [2.0, 2.0]]
    rows = [(1000 + i, vector) for i, vector in enumerate(odd)] + [(None, [1.0, 1.0])] + whole_vectors(40, 2)
    result = found(spark, rows)
    wanted = expected([(i, v and [*v, 0.0, 0.0][:2]) for i, v in rows], 5)
    # A vector without components is one of zeros.
    wanted = expected([(i, [0.0, 0.0] if v == [] else v and [*v, 0.0][:2]) for i, v in rows], 5)
    assert result == wanted


def test_no_vectors_and_no_queries(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, [1.0]), (2, [1.0])]) == []
