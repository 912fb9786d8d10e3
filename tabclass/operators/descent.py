"""Sigmoid model fitted to squared error by full-batch gradient descent.

With x = (1, features...) and p = 1 / (1 + exp(-w.x)), the gradient step of
the squared error (y - p)^2 / 2 is ``w += rate * mean((y - p) * p * (1 - p) * x)``.
Rows are first collapsed to distinct (features, label) with counts, which is exact;
when that table is small (size checked) the steps run on the driver, and
otherwise every step is one distributed aggregate over the cached table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_ROWS = 1_000_000


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def batch_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rate: float = 0.2,
    steps: int = 1000,
    local_rows: int = LOCAL_ROWS,
) -> tuple[list[float], dict]:
    """Full-batch descent with the mean gradient; returns [intercept, weights...]."""
    features = list(features)
    compact = (
        df.groupBy(*[_c(f).cast("double").alias(f) for f in features], _c(label).cast("double").alias("_y"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .persist()
    )
    try:
        distinct_rows = compact.count()
        if distinct_rows <= local_rows:
            pdf = compact.toPandas()
            x = np.hstack([np.ones((len(pdf), 1)), pdf[features].to_numpy(float)])
            y = pdf["_y"].to_numpy(float)
            cnt = pdf["_n"].to_numpy(float)
            n = cnt.sum()
            w = np.zeros(x.shape[1])
            history = []
            for _ in range(steps):
                p = 1.0 / (1.0 + np.exp(-(x @ w)))
                history.append(float(cnt @ (y - p) ** 2))
                g = (cnt * (y - p) * p * (1.0 - p)) @ x / n
                w = w + rate * g
            mode = "local"
        else:
            n = compact.agg(F.sum("_n")).first()[0]
            w = np.zeros(len(features) + 1)
            history = []
            xs = [F.lit(1.0)] + [_c(f) for f in features]
            for _ in range(steps):
                z = F.lit(float(w[0]))
                for wj, f in zip(w[1:], features):
                    z = z + F.lit(float(wj)) * _c(f)
                p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
                common = F.col("_n") * (F.col("_y") - p) * p * (F.lit(1.0) - p)
                sq = F.sum(F.col("_n") * F.pow(F.col("_y") - p, 2)).alias("sse")
                row = compact.agg(sq, *[F.sum(common * xj).alias(f"g{j}") for j, xj in enumerate(xs)]).first()
                history.append(float(row["sse"]))
                w = w + rate * np.array([row[f"g{j}"] for j in range(len(xs))]) / n
            mode = "distributed"
    finally:
        compact.unpersist()
    info = {"distinct_rows": distinct_rows, "n_rows": int(n), "mode": mode, "loss_history": history}
    return [float(v) for v in w], info
