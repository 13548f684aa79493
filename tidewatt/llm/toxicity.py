"""Toxic passages and documents by a linear-chain conditional random field (CRF).

Each word is in one of two states, clean or toxic. A word's own evidence comes from weights of its
hashed features (the word and its beginnings); transition weights tie it to its neighbours. The
forward-backward recursion gives each word's probability of being toxic. A document's score is a
logistic function of the toxic words expected in its densest stretch and their share in the whole, so
the small chances of many clean words do not add up; stretches of words that are more likely toxic
than not are the offending offsets.

Labels exist for documents only. A word of a toxic document is labelled toxic if one of its features
is much more frequent in toxic documents than in clean ones, by more than chance explains. Copies of a
document don't make its words telling: only different neighbours count. Telling words and the weights
of a document's score come from the whole texts of a sample of labelled documents, read by the
executors. The chain is fitted on the driver, to one passage of each text that is too long for it.
Every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, saved
from tidewatt.llm.words import SLICE_BYTES, Slice, slices

BEGINNINGS = (4, 5, 6, 7)
FEATURES = 1 << 18
# Training documents of each label, and the words of each that the chain is fitted to.
SAMPLE_ROWS = 1500
SAMPLE_WORDS = 4000
# How many times as frequent in toxic documents a telling feature is, and by how much (as a logarithm
# of likelihoods) its counts beat those of a feature that follows no label.
LEAST_RATIO, LEAST_GAIN = 8.0, np.log(FEATURES) + 3
STRETCH = 100
EPOCHS, STEP, DECAY = 30, 0.3, 1e-6
PENALTY = 0.1
# Weights of a document's score before any are learned: nothing is toxic.
UNTAUGHT = (-4.0, 0.0, 0.0)
FOLDS = 5


def word_features(part: Slice) -> np.ndarray:
    """One row for each feature and one column for each word."""
    hashes = [part.hashes(fold=True), *(part.hashes(seed=n, fold=True, most=n) for n in BEGINNINGS)]
    return np.stack([((h >> np.uint64(40)) % np.uint64(FEATURES)).astype(np.int32) for h in hashes])


def messages(odds: np.ndarray, opens: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward messages of a chain of words, as shares of the two states.

    `odds` is each word's evidence for state 1, `opens` marks words that begin a text. The chain is
    cut into segments that advance together from both possible states; the segments are then joined.
    """
    n = len(odds)
    steps = max(1, int(np.sqrt(n)))
    width = -(-n // steps)
    padded = np.ones(steps * width)
    padded[:n] = odds
    evidence = np.stack([np.ones((steps, width)), padded.reshape(width, steps).T], axis=1)
    resets = np.zeros(steps * width, dtype=bool)
    resets[:n] = opens
    resets = resets.reshape(width, steps).T
    reached = np.empty((steps, 2, 2, width))  # step, state before the segment, state now, segment
    now = np.eye(2)[:, :, None].repeat(width, axis=2)
    for k in range(steps):
        now = now[:, :1] * moves[0][:, None] + now[:, 1:] * moves[1][:, None]
        if resets[k].any():
            now[:, :, resets[k]] = start[None, :, None]
        now = now * evidence[k]
        now /= now.sum(axis=(0, 1))
        reached[k] = now
    before, state = np.empty((2, width)), start
    for i in range(width):
        before[:, i] = state
        state = state @ reached[-1, :, :, i]
        state = state / state.sum()
    joined = (reached * before[:, None]).sum(axis=1)
    return (joined / joined.sum(axis=1, keepdims=True)).transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class Model:
    weights: np.ndarray
    moves: np.ndarray  # exp of the transition weights
    start: np.ndarray
    document: np.ndarray  # weights of the document's score

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of being toxic, and the chances of each pair of neighbouring states."""
        n = features.shape[1]
        if not n:
            return np.empty(0), np.empty((0, 2, 2))
        odds = np.exp(np.clip(self.weights[features].sum(axis=0) + self.weights[-1], -15, 15))
        opens = np.zeros(n + 1, dtype=bool)
        opens[bounds] = True
        ahead = messages(odds, opens[:-1], self.moves, self.start)
        back = messages(odds[::-1], opens[1:][::-1], self.moves.T, np.ones(2) / 2)[::-1]
        both = ahead * back
        both[:, 1] /= odds
        pairs = ahead[:-1, :, None] * self.moves * back[1:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        pairs[opens[1:-1]] = 0
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(document_features(toxic, bounds) @ self.document, -30, 30)))


def document_features(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Of each text: one, the toxic words expected in its densest stretch, and their share in the whole."""
    total, words = np.concatenate([[0.0], np.cumsum(toxic)]), np.diff(bounds)
    ends = np.minimum(np.arange(len(toxic)) + STRETCH, np.repeat(bounds[1:], words))
    densest = np.zeros(len(words))
    if len(toxic):
        densest[words > 0] = np.maximum.reduceat(total[ends] - total[:-1], bounds[:-1][words > 0])
    expected = np.maximum(total[bounds[1:]] - total[bounds[:-1]], 0)
    return np.stack(
        [np.ones(len(words)), np.log(np.maximum(densest, 0) + 0.01), np.log((expected + 0.01) / (words + 10))], axis=1
    )


@dataclass
class Sample:
    """Some training documents: features and text bounds of their words, and each document's label."""

    features: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray

    def counts(self) -> np.ndarray:
        """Clean and toxic documents that have each feature."""
        document = np.repeat(np.arange(len(self.toxic)), np.diff(self.bounds))
        pairs = np.unique((document * FEATURES + self.features).ravel())
        label = self.toxic[pairs // FEATURES]
        return np.stack([np.bincount(pairs[label == y] % FEATURES, minlength=FEATURES) for y in (0, 1)])

    def of_toxic(self) -> np.ndarray:
        """Words of toxic documents."""
        return np.repeat(self.toxic, np.diff(self.bounds)) == 1

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Wanted features in toxic documents, each with the words on both sides of it."""
        words = np.concatenate([[0], self.features[0], [0]]).astype(np.int64)
        row, at = np.nonzero(wanted[self.features] & self.of_toxic())
        return np.stack([self.features[row, at], words[at] * FEATURES + words[at + 2]])

    def inner(self) -> np.ndarray:
        """Words that another word of their text follows, the last word of all left out."""
        inner = np.ones(self.bounds[-1], dtype=bool)
        inner[self.bounds[1:][np.diff(self.bounds) > 0] - 1] = False
        return inner[:-1]


def is_telling(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Features much more frequent in toxic documents; counts and sizes are of clean and toxic ones."""
    shares = np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1)
    gain = (counts * np.log(shares / (np.maximum(sizes, 1) / sizes.sum())[:, None])).sum(axis=0)
    clean, toxic = (counts + 0.5) / (sizes + 1)[:, None]
    return (gain >= LEAST_GAIN) & (toxic >= LEAST_RATIO * clean)


def fit_logistic(given: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method with halved steps."""

    def loss(weights: np.ndarray) -> float:
        sums = given @ weights
        return float(np.sum(np.logaddexp(0, sums) - labels * sums) + PENALTY / 2 * weights @ weights)

    weights = np.zeros(given.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(given @ weights, -30, 30)))
        slope = given.T @ (labels - chance) - PENALTY * weights
        bend = (given * (chance * (1 - chance))[:, None]).T @ given + PENALTY * np.eye(len(weights))
        step, now = np.linalg.solve(bend, slope), loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def fit(samples: list[Sample], telling: np.ndarray) -> Model:
    """Fit the chain to words labelled by `telling` features, by gradient ascent.

    Each step sums the slopes of one sample after the other, so memory follows the samples.
    """
    model = Model(np.zeros(FEATURES + 1), np.ones((2, 2)), np.ones(2) / 2, np.array(UNTAUGHT))
    model.weights[-1] = -4.0
    labelled = [(s, (telling[s.features].any(axis=0) & s.of_toxic()).astype(float)) for s in samples if s.bounds[-1]]
    words = sum(len(wanted) for _, wanted in labelled)
    squares, moves, move_squares = np.full(FEATURES + 1, 1e-8), np.zeros((2, 2)), np.full((2, 2), 1e-8)
    for _ in range(EPOCHS if words else 0):
        slope, move_slope = -DECAY * words * model.weights, np.zeros((2, 2))
        for sample, wanted in labelled:
            now, pairs = model.marginals(sample.features, sample.bounds)
            missing = wanted - now
            for row in sample.features:
                slope[:-1] += np.bincount(row, missing, FEATURES)
            slope[-1] += missing.sum()
            true_pairs = (wanted[:-1] * 2 + wanted[1:]).astype(int)[sample.inner()]
            move_slope += np.bincount(true_pairs, minlength=4).reshape(2, 2) - pairs.sum(axis=0)
        squares += slope**2
        model.weights += STEP * slope / np.sqrt(squares)
        move_squares += move_slope**2
        moves += STEP * move_slope / np.sqrt(move_squares)
        model.moves = np.exp(moves)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents that never serve for training: a fifth of all, by checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def samples_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Sample]]:
    """Ids and whole texts of training documents, from batches of (of, text, toxic)."""
    for batch in batches:
        toxic = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
        for part in slices(batch.column(1)):
            ids = batch.column(0).slice(part.first, part.last - part.first)
            yield ids, Sample(word_features(part), part.bounds, toxic[part.first : part.last])


def telling_features(texts: DataFrame, sizes: np.ndarray) -> np.ndarray:
    """Which features tell toxic documents from clean ones, by the whole of their texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), dtype=np.int64)
        for _, sample in samples_of(batches):
            counts += sample.counts()
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *counts[:, found])], names=["feature", "clean", "toxic"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sample in samples_of(batches):
            places = np.unique(sample.places(telling), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in places], names=["feature", "beside"])

    found = texts.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
    found = found.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    counts[:, found["feature"].to_numpy()] = found["clean"].to_numpy(), found["toxic"].to_numpy()
    telling = is_telling(counts, sizes)
    found = texts.mapInArrow(place, "feature long, beside long").distinct().groupBy("feature").count().toArrow()
    different = np.zeros(FEATURES, dtype=np.int64)
    different[found["feature"].to_numpy()] = found["count"].to_numpy()
    return is_telling(np.stack([counts[0], np.minimum(counts[1], different)]), sizes)


def passages(texts: DataFrame, telling: np.ndarray) -> list[Sample]:
    """Of each text the SAMPLE_WORDS neighbouring words with the most telling ones, or all if it has no more."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sample in samples_of(batches):
            upto = np.concatenate([[0], np.cumsum(telling[sample.features].any(axis=0))])
            parts = []
            for low, high in zip(sample.bounds[:-1], sample.bounds[1:], strict=True):
                last = max(low, high - SAMPLE_WORDS)
                first = low + np.argmax(upto[np.minimum(np.arange(low, last + 1) + SAMPLE_WORDS, high)] - upto[low : last + 1])
                parts.append(sample.features[:, first : min(first + SAMPLE_WORDS, high)].tobytes())
            yield pa.RecordBatch.from_arrays([ids, pa.array(sample.toxic), pa.array(parts, pa.binary())], names=["of", "toxic", "part"])

    kind = texts.schema["of"].dataType.simpleString()
    rows = sorted(map(tuple, texts.mapInArrow(cut, f"of {kind}, toxic long, part binary").collect()))
    samples, start, words = [], 0, 0
    for i, (_, _, part) in enumerate(rows, 1):
        words += len(part)
        if words >= SLICE_BYTES or i == len(rows):
            parts = [np.frombuffer(p, np.int32).reshape(1 + len(BEGINNINGS), -1) for _, _, p in rows[start:i]]
            bounds = np.cumsum([0, *(p.shape[1] for p in parts)])
            samples.append(Sample(np.concatenate(parts, axis=1), bounds, np.array([y for _, y, _ in rows[start:i]])))
            start, words = i, 0
    return samples


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from at most SAMPLE_ROWS toxic and as many clean labelled documents, none held out.

    Texts of any length serve. Without documents of both labels nothing can be learned, and the
    model finds no document toxic.
    """
    known = labels.select(F.col("doc_id").alias("of"), "toxic").filter("toxic in (0, 1)").filter(~held_out(F.col("of")))
    known = known.join(documents.select("doc_id"), F.col("of") == F.col("doc_id"), "left_semi")
    # The sample's ids are drawn first, so that only its texts are fetched.
    draw = F.xxhash64("of")
    drawn = [known.filter(F.col("toxic") == y).orderBy(draw, "of").limit(SAMPLE_ROWS) for y in (0, 1)]
    drawn = drawn[0].union(drawn[1]).withColumnRenamed("toxic", "label")
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))
    texts = saved(texts.select("of", "text", F.col("label").alias("toxic")), "toxicity-sample")
    sizes = np.zeros(2, dtype=np.int64)
    for row in texts.groupBy("toxic").count().collect():
        sizes[row["toxic"]] = row["count"]
    if not sizes.all():
        return fit([], np.zeros(FEATURES, dtype=bool))
    telling = telling_features(texts, sizes)
    model = fit(passages(texts, telling), telling)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sample in samples_of(batches):
            given = document_features(model.marginals(sample.features, sample.bounds)[0], sample.bounds)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*given.T, sample.toxic)], names=["one", "densest", "share", "toxic"])

    rows = np.array(sorted(map(tuple, texts.mapInArrow(describe, "one double, densest double, share double, toxic long").collect())))
    # A copy, since `describe` holds the model as the chain left it.
    return replace(model, document=fit_logistic(rows[:, :3], rows[:, 3]))


def scorer(model: Model):
    """(doc_id, text) to (doc_id, score, offending stretches as [first word, word after the last])."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                toxic = model.marginals(word_features(part), part.bounds)[0]
                spans = []
                for i in range(part.last - part.first):
                    own = np.concatenate([[False], toxic[part.bounds[i] : part.bounds[i + 1]] > 0.5, [False]])
                    spans.append(np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.last - part.first),
                        pa.array(model.scores(toxic, part.bounds)),
                        pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                    ],
                    names=["doc_id", "score", "spans"],
                )

    return score


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Each document's toxicity: doc_id, score from 0 to 1, and offending word offsets.

    Empty and null texts get the score of a text without toxic words. Repeated rows are scored alike.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)  # FEATURES weights, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scorer(shared.value)(batches)

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans array<array<int>>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    documents = corpus_table(spark, folder, "documents")
    model = train(documents, corpus_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )
