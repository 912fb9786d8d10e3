"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.vectors import TOP, best, by_length, grid, merged, searchable, top_lists

BITS_SET = np.array([byte.bit_count() for byte in range(256)], np.uint8)


class Coder(NamedTuple):
    """Turns vectors into bits: their signs after centring and a learned rotation."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int  # codes that differ in so many bits are looked at

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector; every byte is one of the code's substrings."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation that bring the principal components close to the corners of a cube."""
    centre = vectors.mean(0)
    _, _, axes = np.linalg.svd(vectors - centre, full_matrices=False)
    axes = axes[:bits].T
    turned = (vectors - centre) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ turn > 0, 1.0, -1.0).T @ turned)
        turn = (left @ right).T
    return centre, axes @ turn


def learn_coder(sample: np.ndarray, k: int, recall: float, bits: int = 64) -> Coder:
    """Fit the code, and the radius within which ``recall`` of the sample's ``k`` nearest lie."""
    coder = Coder(*learn_rotation(sample, bits), 0)
    codes, most = coder.codes(sample), min(len(sample), 400)
    tried = np.arange(most) * len(sample) // max(most, 1)  # evenly, as rows in order of id may be in groups
    scores = sample[tried] @ sample.T
    scores[np.arange(most), tried] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = BITS_SET[codes[tried][:, None] ^ codes[nearest]].sum(2, dtype=np.int64)
    radius = int(np.quantile(apart, recall, method="higher")) if apart.size else bits
    return coder._replace(radius=radius)


class Index:
    """One table per substring: the codes in order of that byte, and where each value begins."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.begins = [
            np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders)
        ]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes that differ from ``code`` in at most ``radius`` bits, ascending.

        Such a code differs in at most radius / substrings bits in one substring at least, so the
        tables are probed for all bytes as near as that.
        """
        near = np.flatnonzero(BITS_SET <= radius // len(code))
        seen = np.zeros(len(self.codes), bool)
        for byte, order, begins in zip(code, self.orders, self.begins):
            keys = near ^ byte
            seen[np.concatenate([order[a:b] for a, b in zip(begins[keys], begins[keys + 1])])] = True
        found = np.flatnonzero(seen)
        return found[BITS_SET[self.codes[found] ^ code].sum(1, dtype=np.int64) <= radius]


def near_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_rows: int = 8192,
    query_rows: int = 8192,
    candidate_rows: int = 32768,
) -> DataFrame:
    """Each query's ``k`` nearest found by inner product: query_id, rank, vec_id, score.

    Inputs and ties are as for the exact search.  The code and its radius are fitted on the
    ``sample_rows`` candidates of smallest hashed id; all candidates are indexed, in shards.  Where a
    shard has fewer than ``k`` codes within the radius, it is widened, so no query comes back short.
    Vectors of a length that the sample lacks are searched in full.
    """
    sample = candidates.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
    coders = {
        length: learn_coder(rows, k, recall)
        for length, (_, rows) in (by_length(sample) if sample.num_rows else {}).items()
        if len(rows) > k
    }

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        shelves = by_length(right) if right.num_rows else {}
        for length, (query_ids, rows) in (by_length(left) if left.num_rows else {}).items():
            if length not in shelves:
                continue
            ids, matrix = shelves[length]
            if coder := coders.get(length):
                index, codes = Index(coder.codes(matrix)), coder.codes(rows)
            for place, query_id in enumerate(query_ids):
                near = np.arange(len(ids))
                if coder:
                    radius = coder.radius
                    while len(near := index.within(codes[place], radius)) < min(k + 1, len(ids)):
                        radius += codes.shape[1]
                near = near[ids[near] != query_id]
                scores = np.einsum("ij,j->i", matrix[near], rows[place])
                top = best(scores, ids[near], k)
                if len(top):
                    found.append((query_id, ids[near][top], scores[top]))
        return top_lists(key[1].as_py(), found, pa.float64())

    left, right, shards = grid(queries, candidates, query_rows, candidate_rows)
    tops = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInArrow(search, TOP.format("double"))
    )
    return merged(tops, shards, k)


def near_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest found of all other embeddings for every ``every``-th id."""
    vectors = searchable(embeddings, "vec_id", "embedding", allow_zero=False)
    return near_top_k(vectors.where(F.col("id") % every == 0), vectors, k)
