"""Vector tables: which rows can be searched, and how they are dealt into bounded tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def searchable(df: DataFrame, id_col: str, vector_col: str, allow_zero: bool = True) -> DataFrame:
    """(id, vector) of the rows that can be searched, the vector as doubles.

    Left out: null ids, null or empty vectors, vectors with a null, NaN or infinite component and,
    unless ``allow_zero``, vectors of zeros.  Of rows that share an id, the smallest vector counts.
    Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    usable = df.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite)
    if not allow_zero:
        usable = usable.where(F.exists(vector, lambda x: x != 0))
    return usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector"))


def grid(
    queries: DataFrame, candidates: DataFrame, query_rows: int, candidate_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Deal queries and candidates into the cells of a grid, so that each pair meets in one cell.

    A cell holds about ``query_rows`` by ``candidate_rows`` rows whatever the input sizes are.
    Returns both sides keyed by (block, shard), and the number of shards.
    """
    blocks = max(1, math.ceil(queries.count() / query_rows))
    shards = max(1, math.ceil(candidates.count() / candidate_rows))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("block", own(blocks)).withColumn("shard", every(shards))
    # Under new names, as a cell's two sides may stem from one table.
    right = candidates.select(F.col("id").alias("id"), F.col("vector").alias("vector"))
    right = right.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    return left, right, shards


def by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of a cell's rows for each vector length, ids ascending."""
    ids = table["id"].to_numpy()
    lists = table["vector"].combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    out = {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out[int(size)] = ids[rows], values[starts[rows, None] + np.arange(size)]
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id; ids ascend."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.argsort(-scores[kept], kind="stable")[:k]]


TOP = "query_id long, shard int, top array<struct<lack:{0},vec_id:long>>"


def top_lists(
    shard: int, found: list[tuple[int, np.ndarray, np.ndarray]], kind: pa.DataType
) -> pa.Table:
    """One row per query: its best candidates in this shard as (minus the score, id)."""
    ends = np.cumsum([0] + [len(ids) for _, ids, _ in found])
    ids = np.concatenate([ids for _, ids, _ in found]) if found else np.empty(0)
    lacks = np.concatenate([-scores for _, _, scores in found]) if found else np.empty(0)
    entries = pa.StructArray.from_arrays(
        [pa.array(lacks, kind), pa.array(ids, pa.int64())], ["lack", "vec_id"]
    )
    return pa.table({
        "query_id": pa.array([q for q, _, _ in found], pa.int64()),
        "shard": pa.array([shard] * len(found), pa.int32()),
        "top": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
    })


def merged(tops: DataFrame, shards: int, k: int, fan_in: int = 16) -> DataFrame:
    """Merge each query's lists in a tree, ``fan_in`` at a time, and number the k best from 1."""
    while True:
        shards = math.ceil(shards / fan_in)
        tops = tops.groupBy("query_id", F.floor(F.col("shard") / fan_in).cast("int").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")
        )
        if shards == 1:
            break
    return tops.select("query_id", F.posexplode("top").alias("place", "entry")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "entry.vec_id",
        (-F.col("entry.lack")).alias("score"),
    )
