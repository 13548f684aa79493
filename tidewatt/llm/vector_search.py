"""Exact search for the largest inner products, by vector length.

Vectors are kept by descending length. The longest are searched first and give each query a floor:
its k-th best score so far. The others are searched in batches, against all queries of a block at
once. Vectors are rotated to the principal axes of the table (an SVD), so a partial sum over the
first axes holds most of a product, and by Cauchy-Schwarz the rest is at most the product of both
remaining lengths. Vectors that reach no query's floor that way are dropped; the others are scored
in full, on the vectors as they were given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, saved

QUERY_BLOCK = 8192
LONGEST = 4096
TILE = 256
# Shares of the axes after which vectors are dropped.
STEPS = (0.25, 0.5)
FOUND = "query_row int, query_id long, vec_id long, score double"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, with zeros where a vector is shorter than `width`."""
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def rests(rotated: np.ndarray, ends: list[int]) -> np.ndarray:
    """Length of each vector without its first axes, for each number of axes in `ends`."""
    return np.stack([np.linalg.norm(rotated[:, end:], axis=1) for end in ends], axis=1)


@dataclass
class Queries:
    """A block of queries; `floor` is the least score that can still be among a query's best."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    axes: np.ndarray
    k: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best (vec_id, vector) rows of each query among the batches, ties to smaller ids."""
        width, count = self.vectors.shape[1], len(self.ids)
        ends = sorted({max(1, int(width * step)) for step in STEPS})
        rotated, floor = self.vectors @ self.axes, self.floor.copy()
        rest = rests(rotated, ends)
        scores, found = np.full((count, self.k), -np.inf), np.zeros((count, self.k), dtype=np.int64)
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, vectors = batch.column(0).to_numpy()[order], matrix(batch.column(1), width)[order]
            turned = vectors @ self.axes
            turned_rest = rests(turned, ends)
            slack = 1e-9 * (1 + np.linalg.norm(vectors, axis=1).max(initial=0))
            for at in range(0, count, TILE):
                own = slice(at, at + TILE)
                least = floor[own] - slack * (1 + np.linalg.norm(self.vectors[own], axis=1))
                near, partial, start = np.arange(len(ids)), np.zeros((len(least), len(ids))), 0
                for i, end in enumerate(ends):
                    partial += rotated[own, start:end] @ turned[near, start:end].T
                    most = partial + rest[own, i, None] * turned_rest[near, i]
                    reached = (most >= least[:, None]).any(axis=0)
                    near, partial, start = near[reached], partial[:, reached], end
                products = self.vectors[own] @ vectors[near].T
                products[self.ids[own, None] == ids[near]] = -np.inf
                scores[own], found[own] = merged(scores[own], found[own], products, ids[near], self.k)
                floor[own] = np.maximum(floor[own], scores[own, -1])
        row, place = np.nonzero((scores > -np.inf) & (scores >= self.floor[:, None]))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(row, pa.int32()), pa.array(self.ids[row], pa.int64()),
                pa.array(found[row, place], pa.int64()), pa.array(scores[row, place], pa.float64()),
            ],
            names=["query_row", "query_id", "vec_id", "score"],
        )


def merged(scores: np.ndarray, ids: np.ndarray, products: np.ndarray, new_ids: np.ndarray, k: int):
    """The k best of both, by score and then by smaller id; `new_ids` ascend."""
    rows, top, top_ids = np.arange(len(scores)), [scores], [ids]
    for _ in range(min(k, products.shape[1])):
        at = products.argmax(axis=1)  # the first of equal ones
        top.append(products[rows, at][:, None])
        top_ids.append(new_ids[at][:, None])
        products[rows, at] = -np.inf
    scores, ids = np.concatenate(top, axis=1), np.concatenate(top_ids, axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, strongest first, from its sums of products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = matrix(batch.column(0), width)
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], names=["cell", "total"])

    sums = vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total"))
    total = np.zeros(width**2)
    for cell, value in sums.collect():  # width * width numbers
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def largest_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The `k` vectors with the largest inner products with each query.

    `vectors` has vec_id and vector (array<double>); rows for which the column `is_query` holds are the
    queries, searched against all rows but those with their own vec_id. Returns query_id, rank (from
    1), vec_id and score; equal scores rank by smaller vec_id, and a query with fewer other vectors has
    fewer ranks. Rows without a vec_id, and vectors that are null or hold null, NaN or infinite
    components, take no part. A shorter vector counts as filled up with zeros. Repeated rows are
    candidates each for itself. Without queries there are no rows.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad)
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector", length.alias("length"), is_query.alias("is_query"))
    vectors = saved(
        vectors.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"), "vectors"
    )
    width, count, query_count = vectors.agg(F.max(F.size("vector")), F.count("*"), F.count_if("is_query")).first()
    share = min(1.0, LONGEST / max(1, count))
    edge = vectors.agg(F.percentile_approx("length", 1 - share)).first()[0]
    axes = principal_axes(vectors, width or 0)
    candidates = vectors.select("vec_id", "vector", "length")
    longest, others = (candidates.filter(part).drop("length") for part in (F.col("length") >= edge, F.col("length") < edge))
    blocks = -(-query_count // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    by_query = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    results = []
    for number in range(blocks):
        rows = vectors.filter(F.col("is_query") & (block == number)).select("vec_id", "vector").toArrow().combine_chunks()
        own = pa.concat_arrays(rows["vector"].chunks)
        queries = Queries(rows["vec_id"].to_numpy(), matrix(own, width), np.full(len(own), -np.inf), axes, k)
        first = saved(_search(longest, queries).withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k), "first-found")
        for row, score in first.filter(F.col("rank") == k).select("query_row", "score").collect():  # one a query of the block
            queries.floor[row] = score
        results.append(
            first.drop("rank").union(_search(others, queries))
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )
    if not results:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, results)


def _search(candidates: DataFrame, queries: Queries) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast(queries)  # at most some QUERY_BLOCK vectors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shared.value.best(batches)

    return candidates.mapInArrow(search, FOUND)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, its components in whole 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = corpus_table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))
