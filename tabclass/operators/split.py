"""Repeatable train/test splits and folds keyed by a row's own key.

A row's assignment depends only on its key and the seed (see
:func:`tabclass.functions.unit_hash`), so it does not change with row order,
partitioning or other rows.  The exact-size and contiguous variants compare each
key with a few cut points, which are found by counting key ranges
(:func:`tabclass.operators.ordered.keys_at`); the rows are neither sorted nor shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions import unit_hash
from tabclass.operators.ordered import keys_at


def holdout_split(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = 0, col: str = "is_test"
) -> DataFrame:
    """Add ``is_test``: true when u(seed, key) < test_size.  No shuffle."""
    return df.withColumn(col, unit_hash(seed, key) < F.lit(float(test_size)))


def holdout_exact(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = 0, col: str = "is_test"
) -> DataFrame:
    """Add ``is_test`` so that exactly ceil(test_size * n) rows are test rows.

    They are the first ones in the order of (u(seed, key), key).  ``key`` must be unique and not null.
    """
    hashed = (unit_hash(seed, key) * F.lit(2.0**52)).cast("long")
    n_test = math.ceil(test_size * df.count() - 1e-12)
    cuts = keys_at(df, hashed, key, [n_test - 1])
    if not cuts:
        return df.withColumn(col, F.lit(False))
    last_hash, last_key = cuts[n_test - 1]
    return df.withColumn(
        col, (hashed < last_hash) | ((hashed == last_hash) & (F.col(f"`{key}`") <= F.lit(last_key)))
    )


def kfold_contiguous(df: DataFrame, key: str, k: int = 5, col: str = "fold") -> DataFrame:
    """Add ``fold`` 0..k-1: contiguous runs in key order, the first n mod k folds one larger.

    ``key`` must be a whole number, unique and not null.
    """
    size, larger = divmod(df.count(), k)
    starts = [fold * size + min(fold, larger) for fold in range(1, k)]
    cuts = keys_at(df, F.col(f"`{key}`"), key, starts)
    fold = F.lit(0)
    for _, first_key in cuts.values():
        fold = fold + (F.col(f"`{key}`") >= F.lit(first_key)).cast("int")
    return df.withColumn(col, fold)


def kfold_hashed(df: DataFrame, key: str, k: int = 5, seed: int = 0, col: str = "fold") -> DataFrame:
    """Add ``fold`` = floor(k * u(seed, key)): shuffled folds of roughly equal size."""
    return df.withColumn(col, F.floor(F.lit(float(k)) * unit_hash(seed, key)).cast("int"))
