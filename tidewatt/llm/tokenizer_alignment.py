"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Where tokens of both end at the same byte, the text can be
cut; between neighbouring cuts lie the smallest groups of tokens that cover the same text. Cuts are
found by divide and conquer: look for a common end near the middle of an interval, by bisecting the
other tokenizer's ends, and go on with both halves. An interval without one is a group. All intervals
of a level are handled at once, as arrays.

Tokens that share bytes are linked. How often each pair of token ids is linked is counted over the
whole corpus, and each document is told how its links compare with these counts. Pairs that make up
at least one in `FREQUENT` links are looked up in a broadcast table, which therefore has at most
`FREQUENT` rows; the others, none of them frequent, are joined by a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatt.llm.tables import corpus_table, saved

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
FREQUENT = 1 << 19
SLICE_BYTES, SLICE_TEXTS = 1 << 21, 1 << 12
# Neither tokenizer has a token across a single space before a letter, and both put a space before a text.
# So the parts between such spaces can be encoded each for itself, and repeated ones only once. A task
# forgets them when it knows more than `MOST_PARTS`.
MOST_PARTS = 1 << 18
SINGLE_SPACE = re.compile(r"(?<=\S) (?=[A-Za-z])")
ID_BITS = 24  # of a pair's key, for each of its two token ids
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<struct<pair: long, links: long>>"
)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A tokenizer's texts-to-ids function and the bytes of each id."""

    encode: object
    tokens: list[bytes]

    def __post_init__(self):
        self.bytes = pa.array(self.tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in self.tokens], dtype=np.int64)


def byte_vocabulary(file: bytes) -> Vocabulary:
    """A byte-level tokenizer; encodes each text with a space before it, special tokens' names as plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    tokenizer, letters = Tokenizer.from_str(file.decode()), _byte_letters()
    tokenizer.encode_special_tokens = True
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        tokens[i] = bytes(letters[letter] for letter in token)

    def encode(texts: list[str]) -> list[list[int]]:
        found = tokenizer.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        return [encoding.ids for encoding in found]

    return Vocabulary(encode, tokens)


def piece_vocabulary(file: bytes) -> Vocabulary:
    """A tokenizer of pieces with byte fallback, which itself puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


def _middle_cuts(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval low to high - 1 of A's tokens, the one nearest its middle that ends where one of B's does, or -1."""
    middle, found = (low + high) // 2, np.full(len(low), -1)
    left, inner, width = np.flatnonzero(high > low), 0, 1
    while len(left):
        away = np.arange(inner, inner + width)
        near = middle[left, None] + np.concatenate([-away, away])
        inside = (near >= low[left, None]) & (near < high[left, None])
        ends = a_ends[np.where(inside, near, 0)]
        shared = inside & (b_ends[np.minimum(np.searchsorted(b_ends, ends), len(b_ends) - 1)] == ends)
        nearest = np.where(shared, np.tile(away, 2), len(a_ends)).argmin(axis=1)
        row, inner, width = np.arange(len(left)), inner + width, 2 * width
        done = shared[row, nearest]
        found[left[done]] = near[row[done], nearest[done]]
        left = left[~done & ((middle[left] - inner >= low[left]) | (middle[left] + inner < high[left]))]
    return found


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of A's tokens end where one of B's does. Texts' tokens start at `bounds`; text ends are common."""
    cut = np.zeros(len(a_ends), dtype=bool)
    low, high = bounds[:-1], bounds[1:] - 1
    cut[high] = True
    while len(low):
        at = _middle_cuts(a_ends, b_ends, low, high)
        low, high, at = low[at >= 0], high[at >= 0], at[at >= 0]
        cut[at] = True
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
    return cut


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class Encoded:
    """Token ids of the text parts seen so far, one after the other."""

    def __init__(self, vocabulary: Vocabulary):
        self.encode = vocabulary.encode
        self.ids, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, parts: list[str]) -> None:
        found = self.encode(parts) if parts else []
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int64, counts.sum()))
        self.counts = np.append(self.counts, counts)

    def joined(self, part_of: np.ndarray, parts_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts in a row, and each text's number of them; `part_of` are their parts, `parts_in` of them in each."""
        sizes = self.counts[part_of]
        ends = _starts(sizes)
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        return self.ids[np.repeat(_starts(self.counts)[part_of], sizes) + within], np.diff(ends[_starts(parts_in)])


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens, joined, are the text."""
    joined = vocabulary.bytes.take(pa.array(ids))
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    return np.array([data[i:j] == text for i, j, text in zip(ends[:-1], ends[1:], texts, strict=True)], dtype=bool)


class Aligner:
    """Aligns slices of texts; `numbers` holds each id's digits with each mark that may follow it."""

    MARKS = (",", "|", ";", "")

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b = a, b
        self.ids = max(len(a.tokens), len(b.tokens))
        self.numbers = pa.array([f"{i}{mark}" for mark in self.MARKS for i in range(self.ids)], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.encoded = Encoded(self.a), Encoded(self.b)

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray | pa.Array]:
        """Columns of ALIGNED but for doc_id, a row for each text."""
        if len(self.places) > MOST_PARTS:
            self._forget()
        places, known = self.places, len(self.places)
        split = [SINGLE_SPACE.split(text) for text in texts]
        part_of = np.array([places.setdefault(part, len(places)) for parts in split for part in parts], dtype=np.int64)
        parts_in, new = np.fromiter(map(len, split), np.int64, len(split)), list(islice(places, known, None))
        for own in self.encoded:
            own.add(new)
        (a, n_a), (b, n_b) = (own.joined(part_of, parts_in) for own in self.encoded)
        whole = [b" " + text.encode() if text else b"" for text in texts]
        good = np.array([bool(text) for text in texts], dtype=bool)
        good &= _same_bytes(self.a, a, n_a, whole) & _same_bytes(self.b, b, n_b, whole)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])

        cut = common_cuts(a_ends, b_ends, _starts(n_a[good]))
        cut_ends = a_ends[cut]
        groups = np.bincount(text_of_a[cut], minlength=len(texts))
        pairs, links, bounds = self._links(a, b, a_ends, b_ends, cut, text_of_a, len(texts))
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": n_a + n_b - groups,
            "groups_sha256": self._digests(a, b, cut, np.searchsorted(cut_ends, b_ends), n_a + n_b),
            "pairs": pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])
            ),
        }

    def _links(self, a, b, a_ends, b_ends, cut, text_of_a, count) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct pairs of linked ids, how many links have them, and where each text's pairs start."""
        # Between neighbouring ends of either kind, one token of each covers the text: that is a link.
        ends = np.sort(np.concatenate([a_ends[~cut], b_ends]), kind="stable")
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        keys = np.sort((text_of_a[of_a] << ID_BITS | a[of_a]) << ID_BITS | b[of_b])
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(first)
        bounds = np.searchsorted(keys[at], np.arange(count + 1) << 2 * ID_BITS)
        return keys[at] & ((1 << 2 * ID_BITS) - 1), np.diff(np.append(at, len(keys))), bounds

    def _digests(self, a, b, cut, group_of_b, counts) -> list[str]:
        """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3; empty without tokens."""
        group_of_a = np.cumsum(cut) - cut
        at_a = np.arange(len(a)) + np.searchsorted(group_of_b, group_of_a)
        at_b = np.arange(len(b)) + np.searchsorted(group_of_a, group_of_b, "right")
        last_of_b = np.append(group_of_b[1:] != group_of_b[:-1], True)[: len(b)]
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[at_a] = a + np.where(cut, 1, 0) * self.ids
        written[at_b] = b + np.where(last_of_b, 2, 0) * self.ids
        bounds = _starts(counts)
        ends = bounds[1:][counts > 0] - 1
        written[ends] += self.ids  # nothing follows a text's last id
        parts = self.numbers.take(pa.array(written))
        places = np.frombuffer(parts.buffers()[1], np.int64)[bounds] if len(parts) else bounds
        data = memoryview(parts.buffers()[2] or b"")
        return [sha256(data[i:j]).hexdigest() if j > i else "" for i, j in zip(places[:-1], places[1:], strict=True)]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts, null ones empty, in lists of about `SLICE_BYTES` or `SLICE_TEXTS`, each with its first text's place."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = min(first + SLICE_TEXTS, max(first + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right"))))
        yield first, [text or "" for text in texts.slice(first, last - first).to_pylist()]
        first = last


@lru_cache(maxsize=1)
def _worker_tool(a_file: bytes, b_file: bytes) -> Aligner:
    """One for all tasks of a Python worker: reading the vocabularies takes as long as aligning a megabyte or more."""
    return Aligner(byte_vocabulary(a_file), piece_vocabulary(b_file))


def aligner(a_file: bytes, b_file: bytes):
    """Arrow batches of (doc_id, text) to rows of ALIGNED."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _worker_tool(a_file, b_file)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts)).cast(pa.int64())
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | tool.align(texts))

    return align


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each pair's number of links in all documents, and whether no other pair of its B id has more."""
    counts = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("links").alias("count"))
    # One B id has at most as many pairs as A has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    return saved(counts.withColumn("best", F.col("count") == F.max("count").over(of_b)), "alignment-counts")


def align_documents(documents: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and of a piece tokenizer (B) align in each document.

    Returns doc_id; n_a and n_b (tokens), n_groups and n_links; groups_sha256 of the groups' ids; n_best
    (links whose pair of ids no other pair with that B id outnumbers in all documents) and count_sum (of
    the links' pair counts). Texts that are null, empty, or altered by a tokenizer have no tokens: zeros
    and an empty string. Every input row has its own result row, repeated ids too.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligner(a_file, b_file), ALIGNED)
    aligned = saved(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned)
    frequent = F.col("count") >= (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    links, common = aligned.select("row", F.inline("pairs")), F.broadcast(counts.filter(frequent))
    looked_up = links.join(common, "pair").unionByName(
        links.join(common.select("pair"), "pair", "left_anti").join(counts.filter(~frequent), "pair")
    )
    scores = looked_up.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("links")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return aligned.drop("pairs").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents under the two tokenizers in the folder `tokenizers` (default: TOKENIZER_DIR)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_BPE, PIECE_BPE):
        with open(os.path.join(tokenizers, name), "rb") as file:
            files.append(file.read())
    return align_documents(corpus_table(spark, folder, "documents"), *files)
