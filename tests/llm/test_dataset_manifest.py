"""The manifest against one built row by row in plain Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from odd_rows import documents, odd_documents

from tidewatt.llm import dataset_manifest as manifest


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climbs(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The top of a tree, and each leaf's way there: its branch and the run's digests at each level."""
    ways, holds = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for node, leaves in enumerate(holds):
            for leaf in leaves:
                ways[leaf].append((node % fanout, runs[node // fanout]))
        nodes = [hashed("".join(run)) for run in runs]
        holds = [sum(holds[i : i + fanout], []) for i in range(0, len(holds), fanout)]
    return nodes[0], ways


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """Result rows for (doc_id, source, leaf, seen) rows."""
    order = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), r[2]))
    trees = [list(group) for _, group in groupby(order, key=lambda r: r[1])]
    tops = [climbs([row[2] for row in tree], fanout) for tree in trees]
    if not tops:
        return []
    root, onward = climbs([top for top, _ in tops], fanout)
    out = []
    for tree, (top, ways), above in zip(trees, tops, onward, strict=True):
        for (doc_id, source, leaf, seen), way in zip(tree, ways, strict=True):
            siblings, folded = "", seen
            for branch, run in way + above:
                siblings += "".join(digest for i, digest in enumerate(run) if i != branch)
                folded = hashed("".join([*run[:branch], folded, *run[branch + 1 :]]))
            out.append((doc_id, source, leaf, top, root, hashed(siblings), folded, folded == root))
    return out


def check(spark, rows: list[tuple], fanout: int) -> None:
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string, seen string")
    assert sorted(map(tuple, manifest.verify_rows(df, fanout).collect()), key=repr) == sorted(expected(rows, fanout), key=repr)


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_equals_a_tree_built_in_one_piece(spark, monkeypatch, fanout):
    monkeypatch.setattr(manifest, "PART_LEAVES", 7)
    rows = []
    for source, count in {"hot": 90, "one": 1, "ü": 16, "z": 17, None: 5, "": 2}.items():
        for i in range(count):
            leaf = hashed(f"{source} {i}")
            rows.append((100 - i, source, leaf, leaf if i % 3 else hashed("tampered")))
    check(spark, rows, fanout)


@pytest.mark.parametrize("rows", [
    [], [(1, "a", "x", "x")], [(1, "a", "x", "y")], [(1, "a", "x", "x"), (2, "b", "y", "z")],
    [(None, None, "x", "x"), (None, None, "x", "x"), (3, None, "a", "b"), (3, None, "b", "b")],
])
def test_small_and_repeated_rows(spark, rows):
    check(spark, rows, 16)


def test_a_row_is_hashed_with_the_length_of_each_value(spark):
    import pyspark.sql.functions as F

    df = spark.createDataFrame([(12, "ü", None), (None, "", "text")], "a long, b string, c string")
    found = [row[0] for row in df.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [hashed("2:122:ü-"), hashed("-0:4:text")]


def test_documents_without_their_capitals_fail(spark, scratch):
    rows = [*odd_documents(), *((i, f"Some Text {i}" if i % 2 else f"some text {i}") for i in range(40))]
    docs = documents(spark, rows).selectExpr("*", "'en' AS lang", "length(text) AS n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    result = manifest.document_manifest(spark, scratch)
    verified = {row["doc_id"]: row["verified"] for row in result.collect() if row["doc_id"] is not None and row["doc_id"] < 40}
    from zlib import crc32

    assert result.count() == len(rows)
    assert verified == {i: not (i % 2 and crc32(str(i).encode()) % 5 == 0) for i in range(40)}
