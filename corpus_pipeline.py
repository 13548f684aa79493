"""Preparing documents for language-model training: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder) and returns documents; `folder` holds the tables that stages
consult. `run` applies them in order, and writes each stage's result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.decontamination import find_leaks
from tidewatt.llm.mixing import mixed_documents
from tidewatt.llm.near_duplicates import near_duplicates
from tidewatt.llm.sharding import shard_documents
from tidewatt.llm.tables import corpus_table, saved
from tidewatt.llm.toxicity import score_toxicity, train


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among `rejected`."""
    rejected = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents' texts under an id that also tells texts of one doc_id, or of none, apart."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("row")).alias("doc_id"), "text")


def _without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that are not among `rejected`, which has ids of `_by_row`."""
    rejected = rejected.select(F.col("doc_id.doc_id").alias("rejected_id"), F.col("doc_id.row").alias("rejected_row")).distinct()
    same = docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (F.xxhash64(docs["text"]) == rejected["rejected_row"])
    return docs.join(rejected, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely toxic, by a model trained on the labelled ones."""
    model = train(docs, corpus_table(spark, folder, "labels"))
    return _without_rows(docs, score_toxicity(_by_row(docs), model).filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id, and once if its row repeats."""
    return _without(docs, near_duplicates(docs).filter("not kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without_rows(docs, find_leaks(_by_row(docs), corpus_table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled and repeated so that sources reach their target weights."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of each document copy."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
