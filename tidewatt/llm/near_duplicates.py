"""Near-duplicate documents by MinHash.

A document is the set of its distinct runs of some words (shingles), A-Z lower-cased. Documents are
linked when their sets' Jaccard similarity reaches a threshold, and linked documents are one group.

1. One pass over the texts gives each document the minima of many universal hash functions over its
   shingles, and a digest of the set. Documents with equal sets go on as one.
2. Minima are cut into bands. Documents that agree in a band are candidates; connected components
   over the bands gather all candidates of a document in one cluster.
3. Within a cluster, candidates whose signatures are similar enough are compared by their full sets.
   A large cluster is compared in pairs of blocks, so no task holds more than two blocks.
4. Connected components over the confirmed links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.components import connected_components
from tidewatt.llm.tables import corpus_table, saved
from tidewatt.llm.words import BASE, runs, scramble, slices

BANDS = 32
# Chance that two documents at the threshold agree in a band; 32 bands then miss 1 pair in 10,000.
BAND_CHANCE = 0.25
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 20
SKETCH = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>, signature binary"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, a slice of texts at a time."""
    for part in slices(texts):
        words = part.hashes(fold=True)
        shingles, sets = runs(words, width), []
        for low, high in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            if high - low >= width:
                sets.append(np.unique(shingles[low : high - width + 1]))
            else:
                sets.append(runs(words[low:high], high - low) if high > low else np.empty(0, np.uint64))
        yield sets


def band_rows(threshold: float) -> int:
    return max(1, int(math.log(BAND_CHANCE) / math.log(threshold))) if threshold < 1 else 16


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """Minima of `count` hash functions a * x + b over each set; sets must not be empty."""
    random = np.random.default_rng(7)
    a = random.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = random.integers(0, 1 << 64, count, dtype=np.uint64)
    values = np.concatenate(sets) >> np.uint64(32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out, hashed = np.empty((len(sets), count), dtype=np.uint64), np.empty_like(values)
    for i in range(count):
        np.multiply(values, a[i], out=hashed)
        hashed += b[i]
        out[:, i] = np.minimum.reduceat(hashed, starts)
    return out >> np.uint64(32)


def sketcher(width: int, threshold: float):
    """Arrow batches of (doc_id, text) to rows of SKETCH."""
    rows = band_rows(threshold)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in shingle_sets(batch.column(1), width):
                full = [i for i, s in enumerate(sets) if len(s)]
                minima = np.zeros((len(sets), BANDS * rows), dtype=np.uint64)
                if full:
                    minima[full] = signatures([sets[i] for i in full], BANDS * rows)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for i in range(rows):
                    bands = scramble(bands * np.uint64(BASE) + minima[:, i::rows])
                digests = np.array([[s.sum(), scramble(s).sum()] for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(sets)).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                        pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"],
                )
                done += len(sets)

    return sketch


def linker(width: int, threshold: float):
    """Links between the documents of one pair of blocks (or within one block)."""
    share = round(100 * threshold)

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        small, large = sorted((x, y), key=len)
        if 100 * len(small) < share * len(large):
            return False
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        both = int(np.count_nonzero(large[at] == small))
        return 100 * both >= share * (len(x) + len(y) - both)

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, blocks = table["doc_id"].to_numpy(), table["block"].to_numpy()
        sets = [s for part in shingle_sets(pa.concat_arrays(table["text"].chunks), width) for s in part]
        signed = np.stack([np.frombuffer(s, np.uint8) for s in table["signature"].to_pylist()])
        # Five standard deviations below the threshold.
        least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / signed.shape[1])
        one_block, group = blocks.min() == blocks.max() and table["first"][0] == table["last"][0], np.arange(len(ids))
        for i in range(len(ids) - 1):
            later = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            if not one_block:
                later = later[blocks[later] != blocks[i]]
            later = later[np.count_nonzero(signed[later] == signed[i], axis=1) >= least * signed.shape[1]]
            for j in later:
                if group[j] != group[i] and similar(sets[i], sets[j]):
                    group[group == group[j]] = group[i]
        joined = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": pa.array(ids[joined], pa.int64()), "b": pa.array(ids[group[joined]], pa.int64())})

    return link


def candidate_links(documents: DataFrame) -> DataFrame:
    """Each document of a shared band with the least document of that band."""
    bands = documents.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    return bands.join(shared.select("band", "least"), "band").filter("doc_id != least").select("doc_id", "least")


def confirmed_links(documents: DataFrame, sketches: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between different shingle sets that hold on the full sets, enough of them to connect each group."""
    clusters = connected_components(candidate_links(sketches))
    members = saved(
        clusters.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles", "signature"), "node"), "near-members"
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    members = (
        members.join(members.groupBy("component").agg(blocks.alias("blocks")), "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "with"), "last": F.greatest("block", "with")})
        .select("component", "first", "last", "block", "node", "signature")
    )
    texts = documents.select("doc_id", "text").join(members, F.col("doc_id") == F.col("node")).drop("node")
    return texts.groupBy("component", "first", "last").applyInArrow(linker(width, threshold), "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns doc_id, n_shingles (distinct runs of `width` words; a shorter text is one shingle as a
    whole), component_id (the least doc_id of its group) and kept (whether that is its own). Texts
    that are null or have no words have no shingles and are linked with nothing. Rows without a
    doc_id are kept and belong to no group. `threshold` is used in whole hundredths.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = saved(documents.mapInArrow(sketcher(width, threshold), SKETCH), "near-sketches")
    digest = ["digest_a", "digest_b"]
    named = sketches.filter("n_shingles > 0 and doc_id is not null")
    firsts = saved(named.groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "near-sets")
    distinct = saved(
        sketches.join(firsts, [sketches["doc_id"] == firsts["first_id"], *(sketches[d] == firsts[d] for d in digest)])
        .select(*(sketches[c] for c in ("doc_id", "n_shingles", "bands", "signature")))
        .dropDuplicates(["doc_id"]),
        "near-distinct",
    )
    groups = connected_components(confirmed_links(documents, distinct, width, threshold))
    found = firsts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", *digest)
        .join(found, digest, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of three words, similarity 0.85."""
    return near_duplicates(corpus_table(spark, folder, "documents"), width=3, threshold=0.85)
