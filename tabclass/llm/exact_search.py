"""Exact top-k search by inner product: tiled matrix products, partial selection, tree merge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.vectors import TOP, best, by_length, grid, merged, searchable, top_lists


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products; those of integers are exact and stay integers."""
    if queries.dtype.kind == "f":
        return queries @ candidates.T
    largest = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if largest < 2**53:  # doubles hold every partial sum exactly
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int = 8192,
    candidate_rows: int = 8192,
    rows_at_once: int = 512,
) -> DataFrame:
    """Each query's ``k`` candidates of largest inner product: query_id, rank, vec_id, score.

    Both inputs have unique ids in ``id`` and arrays in ``vector``, of doubles or of longs (whose
    scores are longs, as Spark's long arithmetic gives them).  A query never finds its own id.  Ties
    go to the smaller id.  Vectors of another length than the query's are no candidates; a query
    without candidates has no rows.

    Each task multiplies one tile of queries and candidates and keeps ``k`` entries a query, so
    memory is bounded by the tile; lists are merged sixteen at a time.
    """
    whole = dict(queries.dtypes)["vector"] in ("array<bigint>", "array<int>")
    kind = pa.int64() if whole else pa.float64()

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        shelves = by_length(right) if right.num_rows else {}
        for length, (query_ids, rows) in (by_length(left) if left.num_rows else {}).items():
            if length not in shelves:
                continue
            ids, matrix = shelves[length]
            for start in range(0, len(rows), rows_at_once):
                block = products(rows[start : start + rows_at_once], matrix)
                for query_id, scores in zip(query_ids[start : start + rows_at_once], block):
                    top = best(scores, ids, k + 1)
                    top = top[ids[top] != query_id][:k]
                    if len(top):
                        found.append((query_id, ids[top], scores[top]))
        return top_lists(key[1].as_py(), found, kind)

    left, right, shards = grid(queries, candidates, query_rows, candidate_rows)
    tops = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInArrow(search, TOP.format("long" if whole else "double"))
    )
    return merged(tops, shards, k)


def quantised_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` best of all other embeddings for every ``every``-th id, on floor(64 x) components."""
    vectors = searchable(embeddings, "vec_id", "embedding").select(
        "id", F.transform("vector", lambda x: F.floor(64 * x)).alias("vector")
    )
    return exact_top_k(vectors.where(F.col("id") % every == 0), vectors, k)
