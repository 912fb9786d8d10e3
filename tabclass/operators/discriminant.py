"""Linear discriminant analysis from class means and a pooled scatter matrix.

Two passes over the training rows, both distributed:

1. class counts and feature sums;
2. the within-class scatter sum((x - m_k)(x - m_k)'), one NumPy matrix product per
   block of rows, centred by their class means.

Only d x d numbers reach the driver, where the pooled covariance
S = scatter / (n - K) is pseudo-inverted by eigen-decomposition, eigenvalues
below ``rcond`` times the largest counting as zero (full indicator sets are
collinear, so S is singular).  Class k then scores
``x' P m_k - 0.5 m_k' P m_k + ln(p_k)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.linear import Block, block_matrix, feature_blocks


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass
class Discriminant:
    classes: list[int]
    terms: list[str]
    coefficients: np.ndarray  # K x d
    intercepts: np.ndarray  # K

    def scores(self) -> list[Column]:
        out = []
        for k in range(len(self.classes)):
            z = F.lit(float(self.intercepts[k]))
            for j, t in enumerate(self.terms):
                z = z + F.lit(float(self.coefficients[k, j])) * _c(t)
            out.append(z)
        return out

    def predict(self) -> Column:
        """Class with the largest discriminant; the lowest class code wins exact ties."""
        scores = self.scores()
        best = F.lit(self.classes[0])
        best_score = scores[0]
        for k in range(1, len(self.classes)):
            better = scores[k] > best_score
            best = F.when(better, F.lit(self.classes[k])).otherwise(best)
            best_score = F.greatest(best_score, scores[k])
        return best.cast("int")

    def coefficient_rows(self, spark: SparkSession) -> DataFrame:
        rows = []
        for k, cls in enumerate(self.classes):
            rows.append((int(cls), "intercept", float(self.intercepts[k])))
            rows += [(int(cls), t, float(self.coefficients[k, j])) for j, t in enumerate(self.terms)]
        return spark.createDataFrame(rows, "class_code INT, term STRING, coefficient DOUBLE")


def _class_means(blocks: RDD[Block]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Per-class row counts and feature means in one pass; a block's last column is the class."""

    def part(block: Block) -> dict[int, np.ndarray]:
        x = block_matrix(block)
        rows = {int(k): x[x[:, -1] == k] for k in np.unique(x[:, -1])}
        return {k: np.append(own[:, :-1].sum(axis=0), len(own)) for k, own in rows.items()}

    def add(one: dict[int, np.ndarray], other: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return one | {k: one[k] + sums if k in one else sums for k, sums in other.items()}

    sums = blocks.map(part).treeAggregate({}, add, add)
    classes = sorted(sums)
    counts = np.array([sums[k][-1] for k in classes])
    means = np.array([sums[k][:-1] / sums[k][-1] for k in classes])
    return classes, counts, means


def fit_discriminant(
    df: DataFrame, features: Sequence[str], label: str, rcond: float = 1e-10
) -> Discriminant:
    """Fit LDA on rows of ``df`` with numeric ``features`` and an integer ``label``.

    The driver and every task hold a matrix of features by features.
    """
    features = list(features)
    d = len(features)
    blocks = feature_blocks(df, [_c(name) for name in [*features, label]]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes, counts, means = _class_means(blocks)
        class_codes = np.array(classes)

        def scatter(block: Block) -> np.ndarray:
            x = block_matrix(block)
            centred = x[:, :-1] - means[np.searchsorted(class_codes, x[:, -1])]
            return centred.T @ centred

        within = blocks.map(scatter).treeAggregate(np.zeros((d, d)), np.add, np.add)
    finally:
        blocks.unpersist()
    n = counts.sum()
    cov = within / (n - len(classes))
    vals, vecs = np.linalg.eigh(cov)
    keep = vals >= rcond * vals.max() if vals.max() > 0 else np.zeros_like(vals, dtype=bool)
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    coef = means @ inv  # K x d, row k = P m_k (P symmetric)
    priors = counts / n
    intercepts = -0.5 * np.einsum("kd,kd->k", coef, means) + np.log(priors)
    return Discriminant(classes, features, coef, intercepts)
