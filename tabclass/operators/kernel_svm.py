"""Radial-kernel support vector classification, approximated with random Fourier features.

An exact kernel SVM needs the n x n kernel matrix, which no cluster can hold at
scale.  Following Rahimi and Recht (2007), x is mapped to
``z(x) = sqrt(2 / D) * cos(W x + b)`` with ``W ~ N(0, 2 * gamma * I)`` and
``b ~ U(0, 2 pi)``, so that ``z(x).z(x')`` approximates ``exp(-gamma |x - x'|^2)``
with error shrinking as 1/sqrt(D).  A linear soft-margin SVM is then trained on z(x):
it minimises ``0.5 |w|^2 + C * sum(hinge loss)``, with the hinge's corner rounded off
within ``CORNER`` of the margin so that it has a slope everywhere.

Only the original features are cached, as blocks of numbers.  Every pass maps them anew,
one matrix product per block, and Spark adds up D + 2 numbers of each: its part of the
gradient and of the loss.  The driver picks the next point from those sums (L-BFGS).  With many
rows, most steps are taken on evenly spaced ones; all rows then take the search from there to its
end, by the same rule.  W and b are seeded, so the features are repeatable; they are D x d numbers, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.linear import Block, block_matrix, feature_blocks, pack_block

CORNER = 0.1
# About how many rows the search for a starting point reads.
START_ROWS = 200_000

Pairs = list[tuple[np.ndarray, np.ndarray]]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass
class FourierFeatures:
    weights: np.ndarray  # D x d
    offsets: np.ndarray  # D

    @classmethod
    def draw(cls, d: int, n_components: int, gamma: float, seed: int = 0) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_components, d))
        b = rng.uniform(0.0, 2.0 * np.pi, size=n_components)
        return cls(w, b)

    def of(self, x: np.ndarray) -> np.ndarray:
        """The features of every row of ``x``; cosines take most of the time, so single precision serves them."""
        angles = x.astype(np.float32) @ self.weights.T.astype(np.float32) + self.offsets.astype(np.float32)
        return np.sqrt(2.0 / len(self.offsets)) * np.cos(angles).astype(float)


@dataclass
class RbfSvm:
    fourier: FourierFeatures
    weights: np.ndarray
    intercept: float
    terms: list[str]

    def margin(self) -> Column:
        """Signed distance from the boundary; above 0 for class 1."""
        fourier, weights, intercept = self.fourier, self.weights, self.intercept

        @F.pandas_udf("double")
        def margin(xs: pd.Series) -> pd.Series:
            if xs.empty:
                return pd.Series([], dtype=float)
            return pd.Series(fourier.of(np.stack(xs.to_numpy()).astype(float)) @ weights + intercept)

        return margin(F.array(*[_c(t).cast("double") for t in self.terms]))

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``df`` with ``predicted`` (0/1) added to the ``keep`` columns."""
        return df.select(*[_c(k) for k in keep], (self.margin() > 0).cast("int").alias("predicted"))


def rounded_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss and its slope by shortfall, for rows at ``margin`` on the right side of the boundary."""
    short = 1.0 - margin
    near = np.clip(short + CORNER, 0.0, 2.0 * CORNER)
    return near**2 / (4.0 * CORNER) + np.maximum(short - CORNER, 0.0), near / (2.0 * CORNER)


def minimise(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, max_iter: int, tol: float,
    pairs: Pairs | None = None, memory: int = 10,
) -> tuple[np.ndarray, Pairs]:
    """L-BFGS with step halving, until a step lowers the value by less than ``tol`` of it.

    Also returns the last steps with the turns of the gradient, from which a like search can set out.
    """
    value, gradient = evaluate(w)
    pairs = pairs or []
    for _ in range(max_iter):
        direction, shares = -gradient, []
        for moved, turned in reversed(pairs):
            shares.append(moved @ direction / (moved @ turned))
            direction = direction - shares[-1] * turned
        if pairs:
            moved, turned = pairs[-1]
            direction = direction * (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(pairs, reversed(shares)):
            direction = direction + (share - turned @ direction / (moved @ turned)) * moved
        size = 1.0
        while True:
            trial = w + size * direction
            new_value, new_gradient = evaluate(trial)
            if new_value <= value + 1e-4 * size * (gradient @ direction) or size * np.abs(direction).max() < 1e-9:
                break
            size /= 2.0
        if new_value >= value:
            break
        if (trial - w) @ (new_gradient - gradient) > 0:
            pairs = [*pairs, (trial - w, new_gradient - gradient)][-memory:]
        settled = value - new_value <= tol * abs(value)
        w, value, gradient = trial, new_value, new_gradient
        if settled:
            break
    return w, pairs


def fit_rbf_svm(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    C: float = 1.0,
    gamma: float | None = None,
    n_components: int = 512,
    seed: int = 0,
    max_iter: int = 50,
    tol: float = 1e-4,
) -> RbfSvm:
    """Train on rows of ``df``; ``gamma`` defaults to 1 / (number of features)."""
    features = list(features)
    fourier = FourierFeatures.draw(len(features), n_components, 1.0 / len(features) if gamma is None else gamma, seed)
    blocks = feature_blocks(df, [_c(name) for name in [*features, label]]).persist(StorageLevel.MEMORY_AND_DISK)

    def mean_loss(blocks: RDD[Block]) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
        """Mean loss of the rows with the penalty, and its gradient; the last weight is the intercept."""

        def evaluate(w: np.ndarray) -> tuple[float, np.ndarray]:
            def part(block: Block) -> np.ndarray:
                rows = block_matrix(block)
                z, side = fourier.of(rows[:, :-1]), 2.0 * rows[:, -1] - 1.0
                loss, slope = rounded_hinge(side * (z @ w[:-1] + w[-1]))
                pull = -side * slope
                return np.concatenate([pull @ z, [pull.sum(), loss.sum(), len(rows)]])

            total = blocks.map(part).treeReduce(np.add)
            penalised = np.append(w[:-1], 0.0) / (C * n)
            return total[-2] / total[-1] + 0.5 * (penalised @ w), total[:-2] / total[-1] + penalised

        return evaluate

    try:
        n = blocks.map(lambda block: block[0]).sum()
        if n == 0:
            raise ValueError("no training rows")
        w, pairs = np.zeros(n_components + 1), []
        if n >= 2 * START_ROWS:
            step = n // START_ROWS
            few = blocks.map(lambda block: pack_block(block_matrix(block)[::step])).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                w, pairs = minimise(mean_loss(few), w, max_iter, tol)
            finally:
                few.unpersist()
        w, _ = minimise(mean_loss(blocks), w, max_iter, tol, pairs)
    finally:
        blocks.unpersist()
    return RbfSvm(fourier, w[:-1], float(w[-1]), features)
