"""The corpus pipeline on documents made up here: each stage's decisions take effect."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from odd_rows import documents, odd_documents, words
from test_toxicity import INSULTS


def corpus() -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Documents with toxic ones (4 in 20), copies (1 in 20) and leaks (1 in 20), with labels and benchmark."""
    rows, items = [], [(i, " ".join(words(10**6 + i, 50))) for i in range(5)]
    for i in range(600):
        own = words(i, 100)
        if i % 5 == 2:
            own[40:44] = INSULTS
        if i % 20 == 5:
            own = [*rows[i - 4][1].split()[:-1], "edited"]
        if i % 20 == 8:
            own += items[i % 5][1].split()
        rows.append((i, " ".join(own), ["web", "books", "code"][i % 3]))
    return rows, [(i, int(i % 5 == 2)) for i in range(600)], items


def test_every_stage_takes_effect(spark, scratch):
    rows, labels, items = corpus()
    documents(spark, [*rows, rows[0], *odd_documents()]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, left = docs.columns, set(range(600))
    gone = [
        lambda i: i % 5 == 2,
        lambda i: i % 20 == 5,
        lambda i: i % 20 == 8,
    ]
    for (_, stage), is_gone in zip(corpus_pipeline.STAGES, gone, strict=False):
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "stage")
        left = {i for i in left if not is_gone(i)}
        assert docs.columns == columns
        assert {r["doc_id"] for r in docs.filter("doc_id < 9000").collect()} == left
    assert docs.filter("doc_id = 0").count() == 1
    assert {r["doc_id"] for r in docs.filter("doc_id > 9000").collect()} == {i for i, _ in odd_documents() if i}
    mixed = corpus_pipeline.saved(corpus_pipeline.mix_sources(spark, docs, scratch), "stage")
    copies = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert mixed.columns == columns and max(copies.values()) <= 3
    assert corpus_pipeline.assign_shards(spark, mixed, scratch).count() == sum(copies.values())


def test_rejected_texts_go_whatever_their_id(spark, scratch):
    """Toxic and leaked texts (made up here) without an id go; clean texts that share an id with one stay."""
    rows, labels, items = corpus()
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = " ".join(words(7777, 100))
    toxic, leak = " ".join([clean, *INSULTS]), f"{clean} {items[0][1]}"
    for stage, bad in ((corpus_pipeline.drop_toxic, toxic), (corpus_pipeline.drop_benchmark_leaks, leak)):
        docs = documents(spark, [*rows, (None, bad), (None, clean), (8000, bad), (8000, clean)])
        left = stage(spark, docs, scratch).filter("doc_id is null or doc_id = 8000").collect()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in left) == [(0, clean), (8000, clean)]


def test_run_ends_with_shards(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "shard", "slot"} <= set(result.columns)
    assert result.count() > 0
