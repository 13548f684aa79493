"""Licence notices against a plain search for phrases."""

from __future__ import annotations

import random
import re

from odd_rows import documents, odd_documents

from tidewatt.llm.licenses import TEMPLATES, scan_licenses

PHRASES = {template.text: template.label for template in TEMPLATES if template.base}


def expected(text: str | None) -> tuple:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return (
        len(own), len(places), min(starts, default=None), max(starts, default=None),
        ",".join(sorted({label for _, label in places})),
    )


def scanned(spark, texts: list[str | None]) -> list:
    return scan_licenses(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()


def test_phrases_among_random_words(spark):
    random_numbers = random.Random(4)
    vocabulary = sorted({word for template in TEMPLATES for word in template.words}) + ["GNU", "by-", "(CC)", "é", "Public"]
    texts = [
        random_numbers.choice([" ", "-", "\n", ", "]).join(random_numbers.choice([*vocabulary, *PHRASES, "General Public\tLicense"]) for _ in range(n))
        for n in range(150)
    ]
    rows = scanned(spark, texts)
    base = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert [tuple(r[c] for c in base) for r in rows] == [expected(text) for text in texts]
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)


def test_notices_beyond_the_base_phrases(spark):
    rows = scanned(spark, [
        "Licensed under the Apache License, Version 2.0 (the License)",
        "Licensed under an Apache License: version 2.0",  # one common word differs
        "the apache helicopter has a license",
        "Released under the MIT License.",
        "GNU Lesser General Public License",
        "CC BY-SA 4.0",
    ])
    assert [r["labels"] for r in rows] == ["apache", "apache", "", "mit", "gpl,lgpl", "cc-by,cc-by-sa"]
    assert rows[0]["score"] == 1.0 and 0.8 <= rows[1]["score"] < 1.0 and rows[2]["score"] == 0.0


def test_full_notices_with_small_changes_and_scores_up_to_one(spark):
    notices = [template for template in TEMPLATES if len(template.words) > 12]
    changed = []
    for template in notices:
        own = template.words
        own[next(i for i in range(len(own)) if i not in template.required)] = "changed"
        changed.append(" ".join(own).capitalize() + ".")
    rows = scanned(spark, [template.text for template in TEMPLATES] + changed)
    whole, rest = rows[: len(TEMPLATES)], rows[len(TEMPLATES) :]
    assert all(template.label in row["labels"].split(",") for template, row in zip(TEMPLATES, whole, strict=True))
    assert all(template.label in row["labels"].split(",") for template, row in zip(notices, rest, strict=True))
    assert {row["score"] for row in whole} == {1.0} and all(0.8 <= row["score"] <= 1 for row in rest)


def test_odd_rows_and_none(spark):
    rows = odd_documents()
    found = scan_licenses(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"]) for r in found) == sorted((i or 0, expected(text)[0]) for i, text in rows)
    assert {(r["labels"], r["score"], r["first_word"]) for r in found} == {("", 0.0, None)}
    assert scanned(spark, []) == []
