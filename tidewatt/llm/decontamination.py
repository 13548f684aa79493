"""Finding documents that hold benchmark items, by greedy string tiling.

An item and a document share tiles: the longest runs of words they have in common are marked first,
then the longest among what is left, and so on, each word once. An item whose words are mostly
covered has leaked, even if its passages stand in another order or apart. Runs of LEAST_TILE words
that both share are the seeds; only their surroundings are tiled. An item too short for a seed has
leaked if it is a document's whole text.

Benchmark items are searched for in blocks of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table
from tidewatt.llm.words import runs, slices

LEAST_TILE = 5
COVERAGE = 0.6
BLOCK_BYTES = 16 << 20
FILTER_BITS = 22


def _covered(places: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a run of `length` words that starts at one of `places`."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, places, 1)
    np.add.at(change, places + length, -1)
    return np.cumsum(change[:-1]) > 0


def _free(taken: np.ndarray, length: int) -> np.ndarray:
    """Starts of runs of `length` words none of which is taken."""
    total = np.concatenate([[0], np.cumsum(taken)])
    return np.flatnonzero(total[length:] == total[: len(total) - length])


def tile(item: np.ndarray, document: np.ndarray, least: int = LEAST_TILE) -> np.ndarray:
    """The words of `item` covered by tiles of at least `least` words that `document` has too.

    Karp-Rabin hashes of the free runs are compared for one length after the other, longest first.
    """
    item_taken, document_taken = np.zeros(len(item), bool), np.zeros(len(document), bool)
    for length in range(min(len(item), len(document)), least - 1, -1):
        ours, theirs = _free(item_taken, length), _free(document_taken, length)
        item_runs, document_runs = runs(item, length), runs(document, length)
        where = defaultdict(list)
        for place in theirs[np.isin(document_runs[theirs], item_runs[ours])][::-1]:
            where[document_runs[place]].append(place)
        for place in ours if where else ():
            spots = where.get(item_runs[place])
            while spots and not item_taken[place : place + length].any():
                spot = spots.pop()
                if not document_taken[spot : spot + length].any():
                    item_taken[place : place + length] = document_taken[spot : spot + length] = True
    return item_taken


class Items:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.words = ids, []
        for part in slices(pa.array(texts, pa.large_string())):
            words = part.hashes(fold=True)
            self.words += [words[a:b] for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True)]
        self.seeds = [runs(words, LEAST_TILE) for words in self.words]
        seeds = np.concatenate([np.empty(0, np.uint64), *self.seeds])
        owners = np.repeat(np.arange(len(self.seeds)), [len(s) for s in self.seeds])
        order = np.argsort(seeds, kind="stable")
        self.sorted_seeds, self.owners = seeds[order], owners[order]
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[seeds & np.uint64(len(self.seen) - 1)] = True
        self.short = defaultdict(list)
        for owner, words in enumerate(self.words):
            if 0 < len(words) < LEAST_TILE:
                self.short[len(words), int(runs(words, len(words))[0])].append(owner)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the runs that some item has."""
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        return maybe[np.isin(hashes[maybe], self.sorted_seeds)]

    def whole(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Texts that equal an item of fewer than LEAST_TILE words, and that item."""
        for length in sorted({length for length, _ in self.short}):
            texts = np.flatnonzero(np.diff(bounds) == length)
            if len(texts):
                for text, found in zip(texts, runs(words, length)[bounds[texts]], strict=True):
                    for owner in self.short.get((length, int(found)), ()):
                        yield int(text), owner

    def search(self, words: np.ndarray, seeds: np.ndarray, places: np.ndarray, coverage: float) -> Iterator[tuple[int, float]]:
        """Items of which the document's words cover enough; `places` are its seeds in this index."""
        found = np.unique(seeds[places])
        low, high = (np.searchsorted(self.sorted_seeds, found, side) for side in ("left", "right"))
        owners = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low, high, strict=True)]))
        for owner in owners:
            item, own = self.words[owner], self.seeds[owner]
            shared = np.flatnonzero(np.isin(own, found))
            if np.mean(_covered(shared, LEAST_TILE, len(item))) < coverage:
                continue
            near = _covered(places[np.isin(seeds[places], own)], LEAST_TILE, len(words))
            # What lies between shared runs becomes one word that no item has.
            kept = np.where(near, words, np.uint64(0))[near | np.concatenate([[False], near[:-1]])]
            share = float(np.mean(tile(item, kept)))
            if share >= coverage:
                yield int(owner), share


def searcher(items: Items, coverage: float):
    """(doc_id, text) to (doc_id, number of the item, coverage)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners, shares = [], [], []
            for part in slices(batch.column(1)):
                words = part.hashes(fold=True)
                seeds = runs(words, LEAST_TILE)
                places = items.has(seeds)
                text = np.searchsorted(part.bounds, places, "right") - 1
                inside = places + LEAST_TILE <= part.bounds[text + 1]
                places, text = places[inside], text[inside]
                for i in np.unique(text):
                    low, high = part.bounds[i], part.bounds[i + 1]
                    own = places[text == i] - low
                    for owner, share in items.search(words[low:high], seeds[low:high], own, coverage):
                        rows.append(part.first + i)
                        owners.append(owner)
                        shares.append(share)
                for i, owner in items.whole(words, part.bounds):
                    rows.append(part.first + i)
                    owners.append(owner)
                    shares.append(1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(owners, pa.int32()), pa.array(shares, pa.float64())],
                names=["doc_id", "item", "coverage"],
            )

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id and the covered share of the item's words.

    One row for each document row and item with at least `coverage`; documents without leaks have
    none. Words are compared with A-Z lower-cased. Items of fewer than LEAST_TILE words are too short
    to tell a leak from chance inside a longer text, and are found only as the whole text of a
    document. Null texts are never found. Equal item texts are reported under each of their ids.
    """
    spark = documents.sparkSession
    documents, doc_type = documents.select("doc_id", "text"), documents.schema["doc_id"].dataType
    benchmark = benchmark.select("item_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = []
    for number in range(blocks):
        rows = benchmark.filter(block == number).orderBy("item_id", "text").collect()  # about BLOCK_BYTES
        items = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
        hits = documents.mapInArrow(searcher(items, coverage), f"doc_id {doc_type.simpleString()}, item int, coverage double")
        found.append(hits.join(F.broadcast(names), "item").select("doc_id", "item_id", "coverage"))
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold items of the benchmark."""
    return find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
