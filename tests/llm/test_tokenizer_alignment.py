"""Alignments against plain loops over the tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from odd_rows import documents, odd_documents

from tidewatt.llm import tokenizer_alignment as alignment


@pytest.fixture(scope="module")
def files() -> list[bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (alignment.BYTE_BPE, alignment.PIECE_BPE)]


def expected(rows: list[tuple], files: list[bytes]) -> list[tuple]:
    a, b = alignment.byte_vocabulary(files[0]), alignment.piece_vocabulary(files[1])
    found, counts = [], Counter()
    for doc_id, text in rows:
        spans, whole = [], (" " + (text or "")).encode()
        for vocabulary in (a, b):
            at, own = 0, []
            for token in vocabulary.encode([text or ""])[0]:
                own.append((token, at, at + len(vocabulary.tokens[token])))
                at = own[-1][2]
            spans.append(own)
        if not text or any(b"".join(v.tokens[t] for t, _, _ in own) != whole for v, own in zip((a, b), spans)):
            found.append((doc_id, [], [], [], []))
            continue
        links, first = [], 0
        for x, start, end in spans[0]:
            while spans[1][first][2] <= start:
                first += 1
            other = first
            while other < len(spans[1]) and spans[1][other][1] < end:
                links.append((x, spans[1][other][0]))
                other += 1
        counts.update(links)
        cuts = {end for _, _, end in spans[0]} & {end for _, _, end in spans[1]}
        groups = [[[], []] for _ in cuts]
        for side, own in enumerate(spans):
            group = 0
            for token, _, end in own:
                groups[group][side].append(token)
                group += end in cuts
        found.append((doc_id, spans[0], spans[1], groups, links))
    best = Counter()
    for (_, y), count in counts.items():
        best[y] = max(best[y], count)
    out = []
    for doc_id, own_a, own_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((
            doc_id, len(own_a), len(own_b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
            sum(counts[link] for link in links), sha256(text.encode()).hexdigest() if text else "",
        ))
    return out


def check(spark, rows, files):
    result = alignment.align_documents(documents(spark, rows), *files).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(expected(rows, files), key=repr)


TEXTS = [
    "Plain words, twice: plain words.", "<|endoftext|> and <s> are plain text</s>", " leading and trailing ", "\n\t \r\n",
    "日本語のテキスト と русский текст, ελληνικά", "👩‍👩‍👧 é é \u0000 ﻿", "a▁b", "▁", "x", " ", "aaaaaaaaaaaaaaaaaaaaaaaa" * 9,
    "def f(x):\n    return x  # 12345.678", "Zürich's dog's we'll 1000000",
]


@pytest.mark.parametrize("frequent", [1, 50, 1 << 19])
def test_equals_plain_loops(spark, monkeypatch, files, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    numbers = random.Random(5)
    letters = "abcdefgh  ,.\n0123äß漢🙂"
    made = ["".join(numbers.choices(letters, k=numbers.randrange(200))) for _ in range(60)]
    check(spark, list(enumerate(TEXTS + made)), files)


def test_parts_encoded_alone_equal_whole_texts(files, monkeypatch):
    """Also when earlier parts were forgotten in between."""
    monkeypatch.setattr(alignment, "MOST_PARTS", 3)
    tool = alignment.Aligner(alignment.byte_vocabulary(files[0]), alignment.piece_vocabulary(files[1]))
    texts = ["a b  c   d", "Two words. two\n words", "x 1 y", "end ", " A\u00a0 b \u3000 c\x1c d\x85 e", "same same same"] * 2
    for text in texts:
        found = tool.align([text])
        assert [found["n_a"][0], found["n_b"][0]] == [len(own.encode([text])[0]) for own in (tool.a, tool.b)]


def test_odd_rows(spark, files):
    check(spark, odd_documents(), files)


def test_no_documents(spark, files):
    check(spark, [], files)


def test_cuts_equal_the_ends_in_both():
    numbers = np.random.default_rng(2)
    for density in (0.02, 0.3, 0.9):
        ends = [np.flatnonzero(numbers.random(5000) < density) + 1 for _ in range(2)]
        stops = np.array([1000, 1001, 4000, 5000])
        a, b = (np.union1d(own, stops) for own in ends)
        bounds = np.concatenate([[0], np.searchsorted(a, stops) + 1])
        assert (alignment.common_cuts(a, b, bounds) == np.isin(a, b)).all()
