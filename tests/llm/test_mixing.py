"""The source mix: targets by a plain water-filling, and what the draw takes of each source."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from odd_rows import documents, odd_documents, words

from tidewatt.llm.mixing import MOST_COPIES, WEIGHTS, mix, mixed_documents


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share all words by weight; whoever would exceed the limit gets it, and the rest is shared again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while free:
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * level > MOST_COPIES * sizes[n]}
        for name in full or free:
            target[name] = float(MOST_COPIES * sizes[name]) if full else weight[name] * level
            left -= target[name]
        free -= full or set(free)
    return target


def rows_by_source(counts: dict[str | None, int]) -> list[tuple]:
    """So many texts of 1 to 40 words for each source."""
    sources = [name for name, n in counts.items() for _ in range(n)]
    return [(i, " ".join(words(i, 1 + i % 40)), source) for i, source in enumerate(sources)]


@pytest.mark.parametrize(
    "counts",
    [{"a": 900, "bb": 40, "ccc": 300, None: 10}, {"a": 5000, "bb": 1, "ccc": 1, "dddd": 1}, {"only": 200}],
    ids=["four", "one rules", "one"],
)
def test_targets_and_what_is_taken(spark, counts):
    rows = rows_by_source(counts)
    result = mix(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for row in result:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        largest[row["source"]] = max(largest[row["source"]], row["size"])
        assert 0 <= row["copies"] <= MOST_COPIES and row["taken"] == row["size"] * row["copies"]
    targets = expected_targets(sizes)
    for row in result:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert target - largest[source] <= taken[source] <= target + 1e-6


def test_room_that_long_documents_leave_is_filled(spark):
    """Source "a" is wanted about half: 12,000 short documents and some as long as thousands of them."""
    short = [(i, "five words in each text", "a") for i in range(12_000)]
    long = [(20_000 + i, "word " * 25_000, "a") for i in range(6)]
    other = [(30_000, "word " * 210_000, "bb")]
    docs = documents(spark, [*short, *long, *other]).cache()
    for seed in range(6):
        rows = [r for r in mix(docs, weights=(1, 3), seed=seed).collect() if r["source"] == "a"]
        left = rows[0]["target"] - sum(r["taken"] for r in rows)
        assert 0 <= left
        assert all(r["copies"] or r["size"] > left for r in rows)


def test_reruns_agree_whatever_the_partitioning(spark):
    docs = documents(spark, rows_by_source({"a": 500, "bb": 100}))
    draw = lambda df: sorted((r["doc_id"], r["copies"]) for r in mix(df).collect())
    assert draw(docs) == draw(docs.repartition(7))


def test_longer_documents_have_better_chances(spark):
    """With 5 and 45 words, chances are as 1 to 3, and both lengths are drawn."""
    rows = [(i, " ".join(words(i, 45 if i % 5 == 0 else 5)), "a") for i in range(1500)] + [(2000, "word " * 5000, "bb")]
    result = [r for r in mix(documents(spark, rows), weights=(1, 3)).collect() if r["source"] == "a"]
    long, short = ([r["copies"] for r in result if r["size"] == size] for size in (45, 5))
    assert 2 < (sum(long) / len(long)) / (sum(short) / len(short)) < 4


def test_documents_of_one_size_have_equal_chances(spark):
    """Over many seeds, each document of a source that is wanted half is taken about half the time."""
    docs = documents(spark, [(i, "five words in each text", "a" if i < 20 else "bb") for i in range(80)]).cache()
    taken = Counter()
    for seed in range(12):
        taken.update(r["doc_id"] for r in mix(docs, weights=(1, 7), seed=seed).collect() if r["source"] == "a" and r["copies"])
    assert 0.3 < sum(taken.values()) / (12 * 20) < 0.7
    assert len(taken) == 20


def test_copies_are_written_out_with_their_columns(spark):
    docs = documents(spark, rows_by_source({"a": 300, "bb": 20, "ccc": 30}))
    wanted = {r["doc_id"]: r["copies"] for r in mix(docs).collect() if r["copies"]}
    result = mixed_documents(docs)
    assert result.columns == docs.columns
    assert Counter(r["doc_id"] for r in result.collect()) == wanted


def test_odd_rows_and_none(spark):
    rows = [(doc_id, text, None if i % 3 else "web") for i, (doc_id, text) in enumerate(odd_documents())]
    result = mix(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["size"]) for r in result) == Counter((i, len((t or "").encode().split())) for i, t, _ in rows)
    wanted = Counter({(r["doc_id"], r["size"]): r["copies"] for r in result if r["copies"] and r["doc_id"] in (9006, 9008)})
    mixed = mixed_documents(documents(spark, rows)).filter("doc_id in (9006, 9008)").collect()
    assert Counter((r["doc_id"], len(r["text"].split())) for r in mixed) == wanted
    assert mix(documents(spark, [])).collect() == []
    assert [r["taken"] for r in mix(documents(spark, [(1, None), (2, "")])).collect()] == [0, 0]
