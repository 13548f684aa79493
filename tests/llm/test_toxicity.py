"""The toxicity model: marginals against all labellings, held-out accuracy, and odd rows.

The insults in these texts are made-up words.
"""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from odd_rows import documents, odd_documents, words

from tidewatt.llm.toxicity import FEATURES, Model, fit, held_out, score_toxicity, train
from pyspark.sql import functions as F

INSULTS = ["grobnik", "snarfle", "wibblehead", "dungwort"]


def test_marginals_equal_a_sum_over_all_labellings():
    random_numbers = np.random.default_rng(3)
    weights = np.zeros(FEATURES + 1)
    weights[:50], weights[-1] = random_numbers.normal(0, 1, 50), -0.5
    model = Model(weights, np.exp(random_numbers.normal(0, 1, (2, 2))), np.ones(2) / 2, np.zeros(3))
    features, bounds = random_numbers.integers(0, 50, (3, 12)), np.array([0, 5, 5, 6, 12])
    found, _ = model.marginals(features, bounds)
    evidence = weights[features].sum(axis=0) + weights[-1]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        total, toxic = 0.0, np.zeros(high - low)
        for labels in product((0, 1), repeat=high - low):
            chance = np.exp(sum(evidence[low + i] for i, label in enumerate(labels) if label))
            chance *= np.prod([model.moves[a, b] for a, b in zip(labels, labels[1:], strict=False)])
            total, toxic = total + chance, toxic + chance * np.array(labels)
        assert found[low:high] == pytest.approx(toxic / total)


def made_up(count: int) -> tuple[list[tuple], list[tuple]]:
    """Documents, a fifth of which hold some insults in a row, and their labels."""
    rows, labels, random_numbers = [], [], random.Random(6)
    for i in range(count):
        text = words(i, random_numbers.randrange(20, 200), 800)
        if i % 5 == 2:
            at = random_numbers.randrange(len(text))
            text[at:at] = random_numbers.choices(INSULTS, k=4)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 2)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = made_up(800)
    return train(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_documents_are_told_apart(spark, model):
    rows, labels = made_up(800)
    unseen = documents(spark, rows).filter(held_out(F.col("doc_id")))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(unseen, model).collect()}
    assert len(scores) > 100
    wrong = [i for i, score in scores.items() if (score >= 0.5) != bool(labels[i][1])]
    assert len(wrong) <= 0.02 * len(scores)


def test_offending_words_are_named(spark, model):
    text = " ".join([*words(1, 30, 800), *INSULTS, *words(2, 30, 800)])
    assert score_toxicity(documents(spark, [(1, text)]), model).first()["spans"] == [[30, 34]]


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    scores = score_toxicity(docs.filter(held_out(F.col("doc_id"))), train(docs, labels)).join(labels, "doc_id").collect()
    right = sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scores if r["toxic"] is not None)
    assert right >= 0.93 * len(scores)


def test_odd_rows_and_none(spark, model):
    rows = odd_documents()
    result = score_toxicity(documents(spark, rows), model).collect()
    assert len(result) == len(rows)
    assert all(0 <= r["score"] < 0.5 and r["spans"] == [] for r in result)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_on_odd_labels_or_none(spark):
    labels = [(9001, 1), (9002, 0), (None, 1), (9004, None), (9007, 7), (9007, 1)]
    docs = documents(spark, odd_documents())
    for given in (labels, []):
        model = train(docs, spark.createDataFrame(given, "doc_id long, toxic int"))
        assert all(0 <= r["score"] <= 1 for r in score_toxicity(docs, model).collect())
    assert all(r["score"] < 0.5 for r in score_toxicity(docs, model).collect())
    assert fit([], []).scores(np.empty(0), np.array([0, 0]))[0] < 0.5


def test_a_corpus_of_long_texts_is_learned_from(spark):
    """Insults (made-up words) stand anywhere in texts of 40 kB; none is short."""
    rows, labels, random_numbers = [], [], random.Random(8)
    for i in range(200):
        text = words(i, 7000, 3000)
        if i % 2:
            at = random_numbers.randrange(len(text))
            text[at:at] = random_numbers.choices(INSULTS, k=6)
        rows.append((i, " ".join(text)))
        labels.append((i, i % 2))
    docs = documents(spark, rows)
    model = train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    wrong = [r for r in score_toxicity(docs, model).collect() if (r["score"] >= 0.5) != (r["doc_id"] % 2 == 1)]
    assert len(wrong) <= 4


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_alone_rejects_nothing(spark, label):
    rows, _ = made_up(40)
    docs = documents(spark, rows)
    model = train(docs, spark.createDataFrame([(i, label) for i, _ in rows], "doc_id long, toxic int"))
    assert all(r["score"] < 0.5 for r in score_toxicity(docs, model).collect())
