"""Shards: best fit against a plain search, and the properties of a whole assignment."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from odd_rows import documents, odd_documents, words

from tidewatt.llm.sharding import best_fit_decreasing, pack, shard_documents


def test_best_fit_equals_a_search_of_all_shards():
    random_numbers = random.Random(5)
    sizes = sorted(((random_numbers.choice([1, 3, 50, random_numbers.randrange(1, 100)]), i) for i in range(3000)), reverse=True)
    rooms, chosen = [], []
    for size, _ in sizes:
        fits = [(room, shard) for shard, room in enumerate(rooms) if room >= size]
        room, shard = min(fits, default=(100, len(rooms)))
        rooms += [100] * (shard == len(rooms))
        rooms[shard] = room - size
        chosen.append(shard)
    runs = best_fit_decreasing(sorted(Counter(size for size, _ in sizes).items(), reverse=True), 100)
    assert [shard for _, shard, items in runs for _ in range(items)] == chosen


def test_pack_uses_no_more_than_the_given_shards():
    assert pack({}, 4) == []
    assert pack({7: 1}, 4) == [(7, 0, 1)]
    assert pack({10: 16}, 4) == [(10, shard, 4) for shard in range(4)]
    load = Counter()
    for size, shard, items in pack({size: 1 + size % 7 for size in range(1, 3000)}, 16):
        load[shard] += size * items
    assert len(load) == 16 and max(load.values()) < 1.002 * min(load.values())


def assigned(spark, rows: list[tuple], shards: int = 4) -> list:
    result = shard_documents(documents(spark, rows), shards).collect()
    slots = defaultdict(list)
    for row in result:
        slots[row["shard"]].append(row["slot"])
        assert 0 <= row["shard"] < shards
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in result) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in data
    )
    return result


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, " ".join(words(i % 700, 5 + i % 90))) for i in range(3000)]
    result, texts = assigned(spark, rows), dict(rows)
    load, homes = Counter(), defaultdict(set)
    for row in result:
        load[row["shard"]] += row["size"]
        homes[texts[row["doc_id"]]].add(row["shard"])
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(len(shards) == 1 for shards in homes.values())


def test_a_text_that_fills_half_of_everything_is_split_evenly(spark):
    load = Counter()
    for row in assigned(spark, [(i, "the same text each time" if i % 2 else " ".join(words(i, 4))) for i in range(8000)]):
        load[row["shard"]] += row["size"]
    assert max(load.values()) < 1.05 * min(load.values())


def test_a_text_that_fits_in_one_shard_stays_together(spark):
    """Copies of one text are about 0.8 of a shard's equal part."""
    copies = [(i, "the same text each time") for i in range(1000)]
    others = [(i, " ".join(words(i, 4))) for i in range(1000, 5000)]
    load, homes = Counter(), set()
    for row in assigned(spark, [*copies, *others]):
        load[row["shard"]] += row["size"]
        if row["doc_id"] < 1000:
            homes.add(row["shard"])
    assert 0.5 < 24 * 1000 / (sum(load.values()) / 4) < 1
    assert len(homes) == 1
    assert max(load.values()) < 1.02 * min(load.values())


def test_odd_rows_and_none(spark):
    assigned(spark, odd_documents())
    assert assigned(spark, []) == []
    assert assigned(spark, [(None, None)])[0]["slot"] == 0
