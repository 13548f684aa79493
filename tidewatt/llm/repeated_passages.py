"""Removing passages that occur more than once, found through fixed-block anchors.

A passage is a run of WINDOW words. Texts are cut into reference blocks of half that length, so
that every passage holds a whole block wherever it stands. The search takes three steps:

1. Blocks are the index; every run of block length, at every position, probes it. Blocks that
   nothing else matches can't be part of a repeated passage.
2. Around the blocks that are left, matches are extended: each passage that holds such a block
   is hashed as a whole, and those that occur again anywhere are kept with their position.
3. Overlapping repeated passages are the maximal repeats, whose words are removed.

Hashes travel in packed arrays, one for each hash bucket and some megabytes of text. A passage that
is repeated within those megabytes is sent twice at most, so frequent passages don't pile up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table
from tidewatt.llm.words import Slice, runs, slices

WINDOW = 35
# Bytes of text whose hashes go into one bucket, and words whose hashes are packed together.
BUCKET_BYTES = 16 << 20
PACK_WORDS = 1 << 20
# Bytes kept of a hash, besides what its bucket tells. Probes may match by chance, passages not.
PROBE_BYTES, PASSAGE_BYTES = 4, 8


def _packed(values: np.ndarray, width: int) -> bytes:
    return values.astype(f"u{width}").tobytes()


def _unpacked(chunks: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), f"u{width}")


def _positions(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its text, its place in it, and how many words of the text are left from there."""
    lengths = np.diff(part.bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(text)) - part.bounds[text]
    return text, place, lengths[text] - place


class _Pack:
    """Hashes with their place, gathered over several slices and given out by bucket."""

    def __init__(self, buckets: int, width: int, everywhere: bool):
        self.buckets, self.width, self.everywhere = buckets, width, everywhere
        self.clear()

    def clear(self) -> None:
        self.parts, self.keys, self.words, self.texts = [], [], 0, 0

    def add(self, keys: np.ndarray, bucket: np.ndarray, hashes: np.ndarray, text: np.ndarray, place: np.ndarray) -> None:
        self.parts.append((bucket, hashes, text + self.texts, place))
        self.keys.append(keys)
        self.texts += len(keys)
        self.words += len(hashes)

    def rows(self) -> pa.RecordBatch:
        """A row for each bucket: probes (sorted, repeated ones twice), and located hashes."""
        bucket, hashes, text, place = map(np.concatenate, zip(*self.parts, strict=True))
        keys, out = np.concatenate(self.keys), []
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[i] : cuts[i + 1]]
            probes = b""
            if self.everywhere:  # only anchors are located
                found, counts = np.unique(hashes[own], return_counts=True)
                probes = _packed(np.concatenate([found, found[counts > 1]]), self.width)
                own = own[place[own] % ANCHOR == 0]
            texts, index = np.unique(text[own], return_inverse=True)
            out.append((
                int(i), probes, _packed(hashes[own], self.width), keys[texts].tobytes(),
                index.astype(np.int32).tobytes(), place[own].astype(np.int32).tobytes(),
            ))
        self.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=list(PACK_COLUMNS))


ANCHOR = (WINDOW + 1) // 2
PACK_COLUMNS = {"bucket": "long", "probes": "binary", "hashes": "binary", "keys": "binary", "texts": "binary", "places": "binary"}
PACK = ", ".join(f"{name} {kind}" for name, kind in PACK_COLUMNS.items())
PLACES = "doc_key long, text_key long, places array<int>"


def _keys(batch: pa.RecordBatch, part: Slice) -> np.ndarray:
    return np.stack([batch.column(i).to_numpy()[part.first : part.last] for i in (0, 1)], axis=1)


def block_packer(buckets: int):
    """(doc_key, text_key, text) to packed hashes of all runs of block length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _Pack(buckets, PROBE_BYTES, everywhere=True)
        for batch in batches:
            for part in slices(batch.column(2)):
                hashes = runs(part.hashes(), ANCHOR)
                text, place, left = (x[: len(hashes)] for x in _positions(part))
                own = np.flatnonzero((left >= ANCHOR) & (place + left >= WINDOW))
                hashes = hashes[own]
                bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
                packed.add(_keys(batch, part), bucket.astype(np.int64), hashes, text[own], place[own])
                if packed.words >= PACK_WORDS:
                    yield packed.rows()
        if packed.words:
            yield packed.rows()

    return pack


def passage_packer(buckets: int):
    """(doc_key, text_key, text, doc_id, places of matched blocks) to packed hashes of passages round them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _Pack(buckets, PASSAGE_BYTES, everywhere=False)
        for batch in batches:
            anchors = batch.column(4)
            for part in slices(batch.column(2)):
                near = np.zeros(len(part.starts) + 1, dtype=np.int32)
                for i, row in enumerate(range(part.first, part.last)):
                    at = anchors[row].values.to_numpy() + part.bounds[i]
                    np.add.at(near, np.maximum(at + ANCHOR - WINDOW, part.bounds[i]), 1)
                    np.add.at(near, at + 1, -1)
                text, place, left = _positions(part)
                own = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (left >= WINDOW))
                if not len(own):
                    continue
                hashes, other = (runs(part.hashes(seed), WINDOW)[own] for seed in (1, 2))
                bucket = (other >> np.uint64(24)) % np.uint64(buckets)
                packed.add(_keys(batch, part), bucket.astype(np.int64), hashes, text[own], place[own])
                if packed.words >= PACK_WORDS:
                    yield packed.rows()
        if packed.words:
            yield packed.rows()

    return pack


def repeat_finder(width: int):
    """The located hashes of a bucket that occur again, as places by text."""

    def find(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_pylist() for name in ("probes", "hashes", "keys", "texts", "places")}
        hashes = _unpacked(columns["hashes"], width)
        probes = _unpacked(columns["probes"], width) if any(columns["probes"]) else hashes
        found, index, counts = np.unique(probes, return_inverse=True, return_counts=True)
        repeated = counts[index] > 1 if probes is hashes else np.isin(hashes, found[counts > 1])
        keys = np.frombuffer(b"".join(columns["keys"]), np.int64).reshape(-1, 2)
        texts = [np.frombuffer(x, np.int32) for x in columns["texts"]]
        first = np.cumsum([0, *(len(x) // 16 for x in columns["keys"])])
        text = np.concatenate([x + n for x, n in zip(texts, first[:-1], strict=True)])[repeated]
        places = np.frombuffer(b"".join(columns["places"]), np.int32)[repeated]
        order = np.argsort(text, kind="stable")
        own, starts = np.unique(text[order], return_index=True)
        lists = pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), places[order])
        return pa.table({"doc_key": keys[own, 0], "text_key": keys[own, 1], "places": lists})

    return find


def remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, places of repeated passages) to the words that are left."""
    for batch in batches:
        texts, places, out = batch.column(1), batch.column(2), []
        for i in range(batch.num_rows):
            words = (texts[i].as_py() or "").encode().split()
            n = len(words)
            if places[i].is_valid:
                change = np.zeros(n + 1, dtype=np.int32)
                at = np.unique(places[i].values.to_numpy())
                change[at] += 1
                change[at + WINDOW] -= 1
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            out.append((n, n - len(words), b" ".join(words).decode()))
        counts, removed, kept = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _by_text(packs: DataFrame, width: int) -> DataFrame:
    places = packs.groupBy("bucket").applyInArrow(repeat_finder(width), PLACES)
    return places.groupBy("doc_key", "text_key").agg(F.flatten(F.collect_list("places")).alias("places"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words of passages that occur more than once.

    Every occurrence goes, the first included, whether in one document or in several. Words are runs
    of bytes other than ASCII blanks and compared unchanged. Returns doc_id, n_words, n_removed and
    kept_text, the words left, joined by one space. A null text has no words; a text shorter than a
    passage stays whole. Repeated rows are copies of each other and lose all passages.
    """
    text_key = F.xxhash64("text")
    documents = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), text_key).alias("doc_key"), text_key.alias("text_key"), "doc_id", "text"
    )
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)
    key = ["doc_key", "text_key"]
    blocks = documents.select(*key, "text").mapInArrow(block_packer(buckets), PACK)
    # Both joins take the same columns, doc_id included, so that Spark shuffles the texts once.
    near = documents.join(_by_text(blocks, PROBE_BYTES), key).select(*key, "text", "doc_id", "places")
    passages = near.mapInArrow(passage_packer(buckets), PACK)
    repeated = _by_text(passages, PASSAGE_BYTES)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return documents.join(repeated, key, "left").select("doc_id", "text", "places").mapInArrow(remover, schema)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of every document, as counts and a digest of the text."""
    kept = remove_repeated_passages(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
