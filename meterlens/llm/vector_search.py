"""Exact top-k search by inner product with a uniform threshold, in three phases.

The dimensions are cut into a few lists; a vector's score is the sum of its partial scores.

1. Every task takes the best entries of each list for each query and adds up their full
   scores. The k-th best of these over all tasks is a safe cutoff: the true k-th score is
   no lower.
2. A vector that reaches the cutoff must reach cutoff / lists in at least one list, so only
   such entries are collected.
3. Their remaining partial scores are added, and each task returns its k best.

Vectors and queries meet block by block, so that a task's memory is bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterlens.llm.staging import staged

#: Vectors and queries in one block, about.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Lists that the dimensions are cut into.
LISTS = 4
#: Queries compared at a time within a block.
_AT_ONCE = 128

_FOUND = "query_id long, vec_id long, score long"


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold ``vec_id`` and ``values``, an array of longs. A query meets every
    vector of its own length except those with its own ``vec_id``; ties go to the smaller
    ``vec_id``. Rows with a null in either column take no part; a query without any
    candidate has no rows. A score beyond the range of a long is cut to it.
    """
    queries, vectors = (df.select("vec_id", "values").dropna().filter("size(values) > 0") for df in (queries, vectors))
    vector_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    keys = ["length", "vector_block", "query_block"]
    left = _in_blocks(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    right = _in_blocks(queries, "query_block", query_blocks, "vector_block", vector_blocks).select(
        *keys, F.col("vec_id").alias("query_id"), F.col("values").alias("asked")
    )

    def met(asked: DataFrame, phase) -> DataFrame:
        return left.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(phase, _FOUND)

    turn = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = met(right.withColumn("cutoff", F.lit(None).cast("long")), _blockwise(_best_of_lists, k))
    cutoffs = first.select("query_id", "score", F.row_number().over(turn).alias("rank")).filter(F.col("rank") == k)
    known = staged(cutoffs.select("query_id", F.col("score").alias("cutoff")), "search-cutoffs")
    found = met(right.join(known, "query_id", "left"), _blockwise(_above_cutoff, k))
    ranked = found.select("query_id", F.row_number().over(turn).alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all, on components in steps of 1/256."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    component = lambda x: x.cast("double")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(component(x)) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(component(x) * 256).cast("long"))
    stepped = vectors.filter(sound).select("vec_id", steps.alias("values"))
    return search(stepped.filter("vec_id % 50 = 0"), stepped)


def _in_blocks(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Each row in its own block, once for every block of the other side."""
    return rows.select(
        "vec_id",
        "values",
        F.size("values").alias("length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
    )


def _blockwise(phase, k: int):
    """Runs a phase for the queries and vectors of one block, some queries at a time."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, asked = vectors.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
            held, wanted = _matrix(vectors.column("values")), _matrix(queries.column("asked"))
            peak = int(np.abs(held).max()) * int(np.abs(wanted).max()) * held.shape[1]
            # Doubles add whole numbers exactly up to 2**53; beyond that Python's integers do.
            kind = np.float64 if 0 <= peak < 1 << 53 else object
            held, wanted = held.astype(kind), wanted.astype(kind)
            cutoffs = queries.column("cutoff").to_pylist()
            for at in range(0, len(asked), _AT_ONCE):
                lists = [
                    wanted[at : at + _AT_ONCE, part] @ held[:, part].T
                    for part in np.array_split(np.arange(held.shape[1]), min(LISTS, held.shape[1]))
                ]
                for row, query in enumerate(asked[at : at + _AT_ONCE]):
                    partial = np.stack([scores[row] for scores in lists])
                    near = phase(partial, k, cutoffs[at + row])
                    near = np.unique(near[ids[near] != query])
                    scores = partial[:, near].sum(axis=0)
                    best = np.argsort(-scores, kind="stable")[:k]
                    limits = np.iinfo(np.int64)
                    exact = [min(max(int(s), limits.min), limits.max) for s in scores[best]]
                    found.append(np.array([np.full(len(best), query), ids[near[best]], exact], dtype=np.int64))
        query, vector, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query, "vec_id": vector, "score": score})

    return run


def _matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)


def _best_of_lists(partial: np.ndarray, k: int, cutoff: int | None) -> np.ndarray:
    """The best entries of each list; one more than k, as the query may meet itself."""
    most = min(k + 1, partial.shape[1])
    return np.argpartition(-partial, most - 1, axis=1)[:, :most].ravel()


def _above_cutoff(partial: np.ndarray, k: int, cutoff: int | None) -> np.ndarray:
    """The entries that reach their part of the cutoff in some list."""
    if cutoff is None:
        return np.arange(partial.shape[1])
    return np.flatnonzero(partial.max(axis=0) * len(partial) >= cutoff)
