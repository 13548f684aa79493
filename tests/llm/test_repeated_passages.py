"""Removal of repeated passages against a count of all passages."""

from __future__ import annotations

import random
from collections import Counter

from odd_rows import documents, odd_documents, words

from tidewatt.llm.repeated_passages import WINDOW, remove_repeated_passages


def expected(rows: list[tuple]) -> Counter:
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    passages = lambda own: (tuple(own[i : i + WINDOW]) for i in range(len(own) - WINDOW + 1))
    counts, out = Counter(p for _, own in texts for p in passages(own)), Counter()
    for doc_id, own in texts:
        gone = {j for i, p in enumerate(passages(own)) if counts[p] > 1 for j in range(i, i + WINDOW)}
        kept = b" ".join(word for j, word in enumerate(own) if j not in gone).decode()
        out[doc_id, len(own), len(gone), kept] += 1
    return out


def found(spark, rows: list[tuple]) -> Counter:
    result = remove_repeated_passages(documents(spark, rows))
    return Counter(tuple(row) for row in result.select("doc_id", "n_words", "n_removed", "kept_text").collect())


def test_passages_at_all_places_and_lengths(spark):
    """Shared passages from just too short to long, at the start, in the middle and at the end."""
    rows = []
    for i, length in enumerate([WINDOW - 1, WINDOW, WINDOW + 1, WINDOW + 17, WINDOW + 18, 200]):
        shared = words(1000 + i, length)
        for before, after in ((0, 50), (13, 7), (50, 0), (0, 0)):
            number = len(rows)
            rows.append((number, " ".join([*words(number, before), *shared, *words(-number - 1, after)])))
    assert found(spark, rows) == expected(rows)


def test_repeats_within_a_document_and_overlaps(spark):
    passage = words(5, 60)
    rows = [
        (1, " ".join([*passage, "between", *passage])),
        (2, " ".join(["same"] * 300)),
        (3, " ".join(["a", "b"] * 40)),
        (4, " ".join(passage[20:] + words(6, 40))),
        (5, " ".join(words(6, 40) + passage[:40])),
        (6, " ".join(passage).upper()),
    ]
    assert found(spark, rows) == expected(rows)


def test_random_splices(spark):
    pool, random_numbers = words(7, 2000), random.Random(7)
    rows = []
    for i in range(60):
        starts = [random_numbers.randrange(1900) for _ in range(3)]
        rows.append((i, "\n".join(" ".join(pool[s : s + random_numbers.randrange(10, 90)]) for s in starts)))
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = odd_documents() + [(1, " ".join(words(2, 50))), (1, " ".join(words(2, 50))), (None, " ".join(words(2, 50)))]
    assert found(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert not found(spark, [])
