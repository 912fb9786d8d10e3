"""Vector searches against brute force, on rows with ties, repeats and unusable vectors."""

import math

import numpy as np
import pytest

from tabclass.llm.exact_search import products, quantised_neighbours
from tabclass.llm.hash_search import BITS_SET, Index, learn_coder, near_neighbours
from tabclass.llm.vectors import best

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[7]  # ties
    usable = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    odd = [
        (1000, None, 1, None), (1020, [1.0] * 7 + [math.nan], 1, None), (1040, [1.0] * 7 + [math.inf], 1, None),
        (1060, [1.0] * 7 + [None], 1, None), (1080, [], 1, None), (None, [1.0] * 8, 1, None),
        (1100, [1.0, 2.0], 1, None),  # nothing else has two components
    ]
    return usable, odd


def nearest(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]
    return [(int(i), scores[i]) for i in order]


def test_exact_search_equals_brute_force(spark, rows):
    usable, odd = rows
    table = spark.createDataFrame(usable + usable[:5] + odd, SCHEMA)
    got = quantised_neighbours(table, k=20).collect()
    vectors = np.floor(64 * np.array([row[1] for row in usable], np.float32).astype(float)).astype(int)
    want = [(q, n + 1, i, s) for q in range(0, 300, 20) for n, (i, s) in enumerate(nearest(vectors, q, 20))]
    assert sorted(tuple(row) for row in got) == want


def test_hash_search_recall_and_scores(spark, rows):
    usable, odd = rows
    zeros = [(2000, [0.0] * 8, 1, None)]
    table = spark.createDataFrame(usable + odd + zeros, SCHEMA)
    vectors = np.array([row[1] for row in usable], np.float32).astype(float)
    got = near_neighbours(table, k=20).collect()
    assert len(got) == 15 * 20
    hits = 0
    for row in got:
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
        assert row.vec_id != row.query_id
        hits += row.score >= nearest(vectors, row.query_id, 20)[-1][1] - 1e-12
    assert hits >= 0.9 * len(got)


def test_radius_fits_the_whole_sample_not_its_first_rows():
    rng = np.random.default_rng(8)
    close = 3 * rng.normal(size=16) + 0.01 * rng.normal(size=(500, 16))
    sample = np.concatenate((close, rng.normal(size=(3500, 16))))
    coder = learn_coder(sample, 20, 0.9)
    scores = sample @ sample.T
    np.fill_diagonal(scores, -np.inf)
    codes, nearest = coder.codes(sample), np.argsort(-scores, axis=1)[:, :20]
    apart = BITS_SET[codes[:, None] ^ codes[nearest]].sum(2, dtype=np.int64)
    assert (apart <= coder.radius).mean() >= 0.87


@pytest.mark.parametrize("search", [quantised_neighbours, near_neighbours])
def test_few_or_no_rows(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.5], 0, ""), (3, [1.0, 0.25], 0, "")], SCHEMA)
    assert [(row.query_id, row.rank, row.vec_id) for row in search(two).collect()] == [(0, 1, 3)]


def test_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(0).integers(0, 256, (500, 4), np.uint8)
    for radius in (0, 3, 9, 14):
        apart = np.bitwise_count(codes ^ codes[0]).sum(1)
        assert Index(codes).within(codes[0], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_integer_products_stay_exact_beyond_doubles():
    big = np.array([[2**40 + 1, 1]])
    assert products(big, np.array([[2**20, 3]]))[0, 0] == (2**40 + 1) * 2**20 + 3


def test_best_breaks_ties_by_id():
    assert best(np.array([1.0, 3.0, 3.0, 2.0, 3.0]), np.arange(5), 2).tolist() == [1, 2]
