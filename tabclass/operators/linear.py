"""Linear scorers: fixed coefficient sets and penalised logistic regression.

A :class:`LinearModel` holds an intercept and one weight per named feature and
scores rows with a plain column expression, ``1 / (1 + exp(-(b + w.x)))``, so
scoring stays inside whole-stage code generation.

:func:`fit_logistic` minimises ``penalty(w) + C * sum(log-loss)`` with one of
two distributed solvers, which the caller chooses between:

* ``newton`` (the default; the driver and every task hold d x d numbers): each iteration is one pass
  over the cached rows in which every block of rows adds its gradient and Hessian
  with two NumPy matrix products; the d x d sums are reduced by Spark and the
  step is solved on the driver.  L2 takes damped Newton steps; L1 takes
  proximal Newton steps whose subproblem is solved by coordinate descent (as in
  GLMNET).  Both converge in about ten passes, to near machine precision, and
  the penalty may or may not cover the intercept.
* ``mllib`` (for very wide inputs, d numbers only): MLlib's L-BFGS / OWL-QN, with ``regParam = 1 / (C * n)``
  and ``standardization=False`` so the penalty applies to the weights as given.
  MLlib never penalises its own intercept and gives a constant feature a zero
  weight, so a penalised intercept is fitted as an ordinary weight on a leading
  column of ones after negating the whole vector and flipping the label on about
  half the rows (chosen by key hash): the log-loss of (-x, 1-y) under w equals
  that of (x, y), and the leading column is no longer constant.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import linear_logit, sigmoid, unit_hash


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass
class LinearModel:
    """Intercept and named weights of a linear scorer."""

    terms: list[str]
    intercept: float
    weights: list[float]
    info: dict = field(default_factory=dict)

    def logit(self) -> Column:
        return linear_logit(self.intercept, dict(zip(self.terms, self.weights)))

    def score(self) -> Column:
        """Probability of the positive class."""
        return sigmoid(self.logit())

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """(term, position, coefficient): 'intercept' at 0, then features in order."""
        rows = [("intercept", 0, float(self.intercept))]
        rows += [(t, i + 1, float(w)) for i, (t, w) in enumerate(zip(self.terms, self.weights))]
        return spark.createDataFrame(rows, "term STRING, position INT, coefficient DOUBLE")


def score_with_each(
    df: DataFrame, models: Iterable[tuple[dict, LinearModel]], label: str, rows: Sequence[Column] | None = None
) -> DataFrame:
    """The label and score of every row under each model, tagged by the model's constants, in one scan.

    ``rows`` says for each model which rows it scores; by default all.
    """
    models = list(models)
    scores = F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in tags.items()],
                 model.score().alias("score"), chosen.alias("_chosen"))
        for (tags, model), chosen in zip(models, rows or [F.lit(True)] * len(models))
    ])
    scored = df.select(_c(label).alias("label"), F.inline(F.filter(scores, lambda one: one["_chosen"])))
    return scored.drop("_chosen")


def coefficient_set(spark: SparkSession, coefficients: DataFrame, set_name: str) -> LinearModel:
    """Load a stored scorer: rows (set_name, position, term, coefficient).

    Only the named set reaches the driver: one weight per feature column.
    """
    rows = coefficients.where(F.col("set_name") == set_name).select("position", "term", "coefficient").collect()
    if not rows:
        raise ValueError(f"no coefficient set named {set_name!r}")
    rows = sorted(rows, key=lambda r: r.position)
    intercepts = [r.coefficient for r in rows if r.term == "intercept"]
    feats = [r for r in rows if r.term != "intercept"]
    return LinearModel(
        terms=[r.term for r in feats],
        intercept=float(sum(intercepts)),
        weights=[float(r.coefficient) for r in feats],
    )


def features_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*[_c(f).cast("double") for f in features]))


# Most numbers (partitions x block size) summed on the driver without a shuffle stage.
DIRECT_REDUCE_LIMIT = 2_000_000


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    C: float = 1.0,
    penalty: str = "l2",
    penalize_intercept: bool = False,
    key: str | None = None,
    solver: str = "newton",
    tol: float = 1e-10,
    max_iter: int = 100,
) -> LinearModel:
    """Fit ``penalty(w) + C * sum(log-loss)`` on the rows of ``df``.

    ``penalty`` is ``'l2'`` (0.5 * |w|^2) or ``'l1'`` (|w|_1).  With
    ``penalize_intercept`` the intercept is part of w.  ``solver`` is ``'newton'`` or
    ``'mllib'``; the latter with a penalised intercept needs a unique ``key`` column.  Rows
    must have no missing feature or label.
    """
    if penalty not in ("l1", "l2"):
        raise ValueError("penalty must be 'l1' or 'l2'")
    features = list(features)
    if solver not in ("newton", "mllib"):
        raise ValueError("solver must be 'newton' or 'mllib'")
    if solver == "newton":
        return _fit_newton(df, features, label, C, penalty, penalize_intercept, tol, max_iter)
    return _fit_mllib(df, features, label, C, penalty, penalize_intercept, key)


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before it is cached.

    Large inputs already arrive in many partitions and are left as they are; a
    single-file input would otherwise run every pass in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def features_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The fixed-length ARRAY<DOUBLE> column of an Arrow batch as an n x d matrix (no copy)."""
    arr = batch.column(batch.schema.get_field_index(column))
    n = len(arr)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, len(flat) // n if n else 0).astype(float, copy=False)


# Rows, which columns have two values, the lower and the higher ones, a bit a row for each, and the other columns.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def pack_block(x: np.ndarray) -> Block:
    """A matrix of some thousand rows, in which a column of only two values takes one bit a row."""
    low, high = x.min(axis=0), x.max(axis=0)
    upper = x == high
    two = (upper | (x == low)).all(axis=0)
    return len(x), two, low[two], high[two], np.packbits(upper[:, two], axis=0), x[:, ~two]


def block_matrix(block: Block) -> np.ndarray:
    rows, two, low, high, bits, others = block
    x = np.empty((rows, len(two)))
    x[:, two] = np.where(np.unpackbits(bits, axis=0, count=rows).view(bool), high, low)
    x[:, ~two] = others
    return x


def feature_blocks(df: DataFrame, columns: Sequence[Column]) -> RDD[Block]:
    """The columns in blocks to cache: indicators of levels take a bit a row there, and numbers eight bytes."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = pickle.dumps(pack_block(features_matrix(batch, "_x")))
                yield pa.RecordBatch.from_pydict({"block": [packed]})

    rows = spread(df.select(F.array(*[column.cast("double") for column in columns]).alias("_x")))
    return rows.mapInArrow(whole, "block BINARY").rdd.map(lambda row: pickle.loads(row["block"]))


@dataclass
class FitSpec:
    """One logistic model to fit: its features, penalty and the rows it trains on.

    ``rows`` names a boolean column of the shared input (None: every row).
    """

    features: list[str]
    C: float = 1.0
    penalty: str = "l2"
    penalize_intercept: bool = False
    rows: str | None = None


def sum_blocks(blocks: DataFrame, into: dict[int, np.ndarray], n_partitions: int) -> None:
    """Add (k, i, v) rows, one block per partition and key k, into ``into[k][i]``.

    Spark sums the blocks entry by entry; when all blocks together are small
    (``DIRECT_REDUCE_LIMIT`` numbers) they are summed straight from one Arrow
    transfer instead, saving a shuffle stage.
    """
    block_size = sum(len(v) for v in into.values())
    if n_partitions * block_size <= DIRECT_REDUCE_LIMIT:
        table = blocks.toArrow()
        ks = table.column("k").to_numpy()
        ix = table.column("i").to_numpy()
        vs = table.column("v").to_numpy()
        for k, acc in into.items():
            sel = ks == k
            np.add.at(acc, ix[sel], vs[sel])
    else:
        for r in blocks.groupBy("k", "i").agg(F.sum("v").alias("v")).collect():
            into[r["k"]][r["i"]] = r["v"]


def _moment_pass(
    blocks: RDD[Block],
    points: dict[int, np.ndarray],
    index: dict[int, np.ndarray],
    masks: dict[int, int],
) -> dict[int, tuple[float, np.ndarray, np.ndarray, int]]:
    """For every model k: log-loss sum, gradient, Hessian at ``points[k]`` and row count.

    One pass serves all models.  A block's first column is 1 and its last the label; model k
    uses the columns ``index[k]`` and the rows whose mask, in column ``masks[k]``, is set.
    Spark adds up one upper triangle per model.
    """
    sizes = [len(w) * (len(w) + 1) // 2 + len(w) + 2 for w in points.values()]

    def part(packed: Block) -> np.ndarray:
        block, sums = block_matrix(packed), []
        for k, w in points.items():
            rows = block if k not in masks else block[block[:, masks[k]] > 0.5]
            x, y = rows[:, index[k]], rows[:, -1]
            z = x @ w
            p = np.exp(-np.logaddexp(0.0, -z))
            h = (x.T * (p * (1.0 - p))) @ x
            loss = float(np.sum(np.logaddexp(0.0, z) - y * z))
            sums += [h[np.triu_indices(len(w))], x.T @ (p - y), [loss, float(len(y))]]
        return np.concatenate(sums)

    total = blocks.map(part).treeAggregate(np.zeros(sum(sizes)), np.add, np.add)
    out = {}
    for (k, w), v in zip(points.items(), np.split(total, np.cumsum(sizes)[:-1])):
        n_h = len(v) - len(w) - 2
        h = np.zeros((len(w), len(w)))
        h[np.triu_indices(len(w))] = v[:n_h]
        h = h + np.triu(h, 1).T
        out[k] = (float(v[-2]), v[n_h:-2], h, int(v[-1]))
    return out


def _prox_quadratic(a: np.ndarray, b: np.ndarray, w: np.ndarray, lam: np.ndarray) -> np.ndarray:
    """argmin_u b.(u-w) + 0.5 (u-w)'A(u-w) + sum(lam*|u|), by coordinate descent."""
    u = w.copy()
    r = np.zeros_like(w)  # A (u - w)
    for _ in range(10_000):
        biggest = 0.0
        for j in range(len(u)):
            ajj = a[j, j]
            if ajj <= 0:
                continue
            grad = b[j] + r[j]
            z = u[j] - grad / ajj
            t = lam[j] / ajj
            new = np.sign(z) * max(abs(z) - t, 0.0)
            if new != u[j]:
                delta = new - u[j]
                r += a[:, j] * delta
                u[j] = new
                biggest = max(biggest, abs(delta))
        if biggest < 1e-15 * max(1.0, np.abs(u).max()):
            break
    return u


def fit_logistic_many(
    df: DataFrame,
    specs: Sequence[FitSpec],
    label: str,
    tol: float = 1e-10,
    max_iter: int = 100,
) -> list[LinearModel]:
    """Fit several logistic models on one DataFrame in shared passes.

    Each pass over the cached rows evaluates every unfinished model (damped
    Newton for L2, proximal Newton for L1), so k models cost about as many
    passes as one.
    """
    specs = list(specs)
    union: list[str] = []
    for sp in specs:
        if sp.penalty not in ("l1", "l2"):
            raise ValueError("penalty must be 'l1' or 'l2'")
        for f in sp.features:
            if f not in union:
                union.append(f)
    mask_cols = sorted({sp.rows for sp in specs if sp.rows is not None})
    masks = {k: 1 + len(union) + mask_cols.index(sp.rows) for k, sp in enumerate(specs) if sp.rows is not None}
    index = {k: np.array([0, *[1 + union.index(f) for f in sp.features]]) for k, sp in enumerate(specs)}
    data = feature_blocks(df, [F.lit(1.0), *[_c(name) for name in [*union, *mask_cols, label]]])
    data.persist(StorageLevel.MEMORY_AND_DISK)

    lam = {}
    for k, sp in enumerate(specs):
        lam[k] = np.ones(len(sp.features) + 1)
        if not sp.penalize_intercept:
            lam[k][0] = 0.0

    def objective(k, w, loss):
        sp = specs[k]
        pen = 0.5 * float(lam[k] @ (w * w)) if sp.penalty == "l2" else float(lam[k] @ np.abs(w))
        return pen + sp.C * loss

    try:
        state = {k: {"w": np.zeros(len(sp.features) + 1)} for k, sp in enumerate(specs)}
        first = _moment_pass(data, {k: st["w"] for k, st in state.items()}, index, masks)
        for k, st in state.items():
            loss, g, h, n = first[k]
            if n == 0:
                raise ValueError("no training rows")
            st.update(loss=loss, g=g, h=h, n=n, obj=objective(k, st["w"], loss), it=0, done=False)
        passes = 1
        for _ in range(max_iter):
            active = [k for k, st in state.items() if not st["done"]]
            if not active:
                break
            for k in active:
                st, sp = state[k], specs[k]
                if sp.penalty == "l2":
                    st["step"] = -np.linalg.solve(np.diag(lam[k]) + sp.C * st["h"], lam[k] * st["w"] + sp.C * st["g"])
                else:
                    st["step"] = _prox_quadratic(sp.C * st["h"], sp.C * st["g"], st["w"], lam[k]) - st["w"]
                st["t"] = 1.0
                st["it"] += 1
            pending = list(active)
            while pending:
                trials = {k: state[k]["w"] + state[k]["t"] * state[k]["step"] for k in pending}
                res = _moment_pass(data, trials, index, masks)
                passes += 1
                retry = []
                for k in pending:
                    st = state[k]
                    t_loss, t_g, t_h, _ = res[k]
                    t_obj = objective(k, trials[k], t_loss)
                    size = st["t"] * np.abs(st["step"]).max()
                    if t_obj <= st["obj"] + 1e-12 * abs(st["obj"]) or size < tol:
                        st.update(w=trials[k], loss=t_loss, g=t_g, h=t_h, obj=t_obj)
                        if size <= tol * max(1.0, np.abs(st["w"]).max()):
                            st["done"] = True
                    else:
                        st["t"] /= 2.0
                        retry.append(k)
                pending = retry
    finally:
        data.unpersist()
    models = []
    for k, sp in enumerate(specs):
        st = state[k]
        info = {"n_train": st["n"], "iterations": st["it"], "passes": passes, "solver": "newton", "objective": st["obj"]}
        models.append(
            LinearModel(terms=list(sp.features), intercept=float(st["w"][0]), weights=[float(v) for v in st["w"][1:]], info=info)
        )
    return models


def _fit_newton(
    df: DataFrame,
    features: list[str],
    label: str,
    C: float,
    penalty: str,
    penalize_intercept: bool,
    tol: float,
    max_iter: int,
) -> LinearModel:
    spec = FitSpec(features, C, penalty, penalize_intercept)
    return fit_logistic_many(df, [spec], label, tol, max_iter)[0]


def _fit_mllib(
    df: DataFrame,
    features: list[str],
    label: str,
    C: float,
    penalty: str,
    penalize_intercept: bool,
    key: str | None,
    tol: float = 1e-9,
    max_iter: int = 2000,
) -> LinearModel:
    y = _c(label).cast("double")
    if penalize_intercept:
        if key is None:
            raise ValueError("penalize_intercept needs a key column")
        sign = F.when(unit_hash("flip", key) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
        xs = [sign] + [sign * _c(f).cast("double") for f in features]
        data = df.select(
            array_to_vector(F.array(*xs)).alias("features"),
            F.when(sign < 0, F.lit(1.0) - y).otherwise(y).alias("label"),
        )
    else:
        data = df.select(features_vector(features).alias("features"), y.alias("label"))
    data = data.persist()
    try:
        n = data.count()
        if n == 0:
            raise ValueError("no training rows")
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            family="binomial",
            regParam=1.0 / (C * n),
            elasticNetParam=1.0 if penalty == "l1" else 0.0,
            standardization=False,
            fitIntercept=not penalize_intercept,
            tol=tol,
            maxIter=max_iter,
        )
        model = lr.fit(data)
    finally:
        data.unpersist()
    coefs = [float(v) for v in model.coefficients.toArray()]
    if penalize_intercept:
        intercept, weights = coefs[0], coefs[1:]
    else:
        intercept, weights = float(model.intercept), coefs
    info = {"n_train": n, "iterations": model.summary.totalIterations, "solver": "mllib"}
    return LinearModel(terms=features, intercept=intercept, weights=weights, info=info)

