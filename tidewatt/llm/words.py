"""Vectorised splitting and hashing of words in Arrow batches of text.

A word is a run of bytes other than the ASCII blanks (space, tab to carriage return). Texts are
cut into slices of about a megabyte, so memory does not follow the batch size; hashes are the
same in every process. A 64-bit hash is a polynomial over random byte values, scrambled at the
end. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C13
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int, fold: bool) -> np.ndarray:
    """Random value of each byte; with `fold`, A-Z have the values of a-z."""
    values = np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Slice:
    """Neighbouring texts of a batch: rows first to last - 1, and where their words are."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1] - 1

    def hashes(self, seed: int = 1, fold: bool = False, most: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first `most` bytes."""
        table, out = byte_values(seed, fold), np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            low = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, low + SLICE_BYTES, "right")))
            size = int(self.ends[j - 1] - low)
            total = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(table[self.data[low : low + size]] * powers(BASE, size), out=total[1:])
            start, end = self.starts[i:j] - low, self.ends[i:j] - low
            end = end if most is None else np.minimum(end, start + most)
            out[i:j] = (total[end] - total[start]) * powers(BASE_INVERSE, size)[start]
            i = j
        return scramble(out)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts in order, in slices of about `most` bytes; a longer text is a slice of its own."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset :][: count + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        part, text_starts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        is_word = ~BLANK[part]
        opens, closes = is_word.copy(), is_word.copy()
        opens[1:] &= ~is_word[:-1]
        closes[:-1] &= ~is_word[1:]
        inner = text_starts[:-1][text_starts[:-1] < len(part)]
        opens[inner] = is_word[inner]
        before = inner[inner > 0] - 1
        closes[before] = is_word[before]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Slice(first, last, part, starts, ends, np.searchsorted(starts, text_starts))
        first = last


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` neighbouring words, text bounds not regarded."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total *= np.uint64(BASE)
        total += words[i : i + count]
    return scramble(total)
