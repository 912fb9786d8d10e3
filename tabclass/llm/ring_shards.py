"""Consistent-hash sharding with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise; a shard's nodes depend on it alone."""
    places = {}
    for shard in range(shards):
        for node in range(nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=4).digest()
            places.setdefault(int.from_bytes(digest, "big"), shard)
    return sorted(places.items())


def capacities(rows: int, shards: int, headroom: float = 0.0) -> list[int]:
    """Most rows of each shard: the mean and ``headroom``, at most one apart."""
    total = rows + int(rows * headroom)
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def fill_ring(
    counts: dict[int, int], owners: list[int], room: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Place each arc's rows: (arc, first rank, end rank, shard, slot of the first rank).

    All arcs first fill the shards that own them; what overflows walks on clockwise, arc by arc, to
    the next node whose shard has room.
    """
    room, used, pieces, left = list(room), [0] * len(room), [], []

    def put(arc: int, done: int, shard: int) -> int:
        n = min(counts[arc] - done, room[shard] - used[shard])
        if n > 0:
            pieces.append((arc, done, done + n, shard, used[shard]))
            used[shard] += n
        return done + max(n, 0)

    for arc in sorted(counts):
        if (done := put(arc, 0, owners[arc])) < counts[arc]:
            left.append((arc, done))
    for arc, done in left:
        node = arc
        while done < counts[arc]:
            node = (node + 1) % len(owners)
            done = put(arc, done, owners[node])
    return pieces


def ring_shards(
    df: DataFrame, key_col: str, shards: int, nodes: int = 64, headroom: float = 0.0
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    A key's hash is a place on a ring, and the next virtual node clockwise names its shard.  A full
    shard takes no more rows: the rest walk on.  Without ``headroom`` the shards' row counts are at
    most one apart; with it, fewer rows move when a shard is added.  Null keys are hashed like any
    value.  Rows that are alike in all columns share their places in any order.  An empty table
    gives an empty one.

    Only the row count of each arc between two nodes reaches the driver, so its work depends on the
    number of nodes and not of rows.  All columns take part in a shuffle, so select those needed
    first; none may be named shard, slot, _arc or _rank.
    """
    ring = ring_nodes(shards, nodes)
    places = np.array([place for place, _ in ring])

    @F.pandas_udf("int")
    def arc_of(spot: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, spot.to_numpy()) % len(places))

    spot = F.shiftrightunsigned(F.xxhash64(F.lit("ring"), F.col(key_col)), 32)
    dealt = df.withColumn("_arc", arc_of(spot))
    counts = {row["_arc"]: row["count"] for row in dealt.groupBy("_arc").count().collect()}
    room = capacities(sum(counts.values()), shards, headroom)
    pieces = df.sparkSession.createDataFrame(
        fill_ring(counts, [shard for _, shard in ring], room),
        "_arc int, _first long, _end long, shard int, _slot long",
    )
    order = Window.partitionBy("_arc").orderBy(spot, *df.columns)
    ranked = dealt.withColumn("_rank", F.row_number().over(order) - 1)
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return (
        ranked.join(F.broadcast(pieces.withColumnRenamed("_arc", "_piece_arc")),
                    (F.col("_arc") == F.col("_piece_arc")) & inside)
        .select(*df.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
    )


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document, with its size (UTF-8 bytes and 16 more) and its text's CRC-32.

    The law that holds is ``rows``: the shards' document counts are at most one apart.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return ring_shards(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
