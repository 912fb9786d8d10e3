"""Evaluation of scored rows: confusion counts, exact curves and areas.

Every metric takes a DataFrame of scored rows and optional ``by`` columns, so one
job evaluates many models, seeds, days or folds at once.  A row's class is
positive when its label equals 1; any other label is negative.

Exact curves and areas never sort a whole group in one task.  Rows are first
collapsed to one row per (group, distinct score) with positive and negative
counts -- a hash aggregation with map-side combining, so a hot group or a hot
score costs nothing extra -- and the running sums over that table are computed
bucket by bucket (see :mod:`tabclass.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.operators.ordered import BUCKET, ROWS_PER_BUCKET, ordered_scan
from tabclass.session import ensure_checkpoint_dir


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that later steps read several times; a
    lost executor then re-reads files instead of recomputing shuffles.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def evaluable(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows that can be evaluated: score neither NULL nor NaN, label not NULL."""
    return df.where(_c(score).isNotNull() & ~F.isnan(_c(score)) & _c(label).isNotNull())


def predict_at(score: str, threshold: float = 0.5, inclusive: bool = False) -> Column:
    """0/1 prediction: ``score > t`` (strict) or ``score >= t`` (inclusive)."""
    hit = _c(score) >= F.lit(threshold) if inclusive else _c(score) > F.lit(threshold)
    return F.when(hit, 1).otherwise(0)


def is_positive(label: str) -> Column:
    return _c(label) == F.lit(1)


# ---------------------------------------------------------------- point metrics


def accuracy(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    threshold: float = 0.5,
    inclusive: bool = False,
) -> DataFrame:
    """n_rows, n_correct and accuracy of ``score > t`` (or ``>=``) against the class."""
    pred_pos = predict_at(score, threshold, inclusive) == 1
    correct = pred_pos == is_positive(label)
    return df.groupBy(*[_c(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(correct).alias("n_correct"),
    ).withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_rows")))


def accuracy_of_labels(
    df: DataFrame, by: Sequence[str] = (), label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """Share of rows whose predicted class equals the label."""
    return df.groupBy(*[_c(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(_c(label) == _c(predicted)).alias("n_correct"),
    ).withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_test")))


def confusion(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    threshold: float = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """tp, fp, fn, tn and accuracy, precision, tpr, fpr (NULL on a zero denominator)."""
    pred = predict_at(score, threshold, inclusive) == 1
    pos = is_positive(label)
    counts = df.groupBy(*[_c(b) for b in by]).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("tpr"),
        _ratio(fp, fp + tn).alias("fpr"),
    )


def squared_error(
    df: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score"
) -> DataFrame:
    """n_rows, sum and mean of (y - score)^2 with y = 1 for positives, else 0."""
    y = F.when(is_positive(label), 1.0).otherwise(0.0)
    return df.groupBy(*[_c(b) for b in by]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.pow(y - _c(score), 2)).alias("sum_squared_error"),
    ).withColumn("mean_squared_error", _ratio(F.col("sum_squared_error"), F.col("n_rows")))


def class_balance(df: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """n_pos, n_neg and pos_share per group."""
    return df.groupBy(*[_c(b) for b in by]).agg(
        F.count_if(is_positive(label)).alias("n_pos"),
        F.count_if(~is_positive(label)).alias("n_neg"),
    ).withColumn("pos_share", _ratio(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")))


# ---------------------------------------------------------------- exact curves


def score_counts(
    df: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score"
) -> DataFrame:
    """One row per (group, distinct score): ``pos`` and ``neg`` counts.

    The result is written to the shared checkpoint folder, since the curve steps
    read it several times.
    """
    counts = df.groupBy(*[_c(b) for b in by], _c(score).alias("score")).agg(
        F.count_if(is_positive(label)).alias("pos"),
        F.count_if(~is_positive(label)).alias("neg"),
    )
    return materialize(counts)


def _scan(counts: DataFrame, by: Sequence[str], rows_per_bucket: int, **kw) -> DataFrame:
    return ordered_scan(
        counts, by, ["score"], descending=True, rows_per_bucket=rows_per_bucket, **kw
    )


def auc_from_counts(
    counts: DataFrame, by: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Exact ROC area from (group, score, pos, neg) rows.

    Each distinct score t adds neg_t * (positives above t + pos_t / 2): the pairs
    it loses plus half its ties.  Divided by P * N; NULL when a class is absent.
    """
    scanned = _scan(counts, by, rows_per_bucket, sums=["pos"])
    won = F.col("neg").cast("double") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos"))
    agg = scanned.groupBy(*[_c(b) for b in by]).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(won).alias("_won2"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when(pairs > 0, F.col("_won2") / (F.lit(2.0) * pairs))
    return agg.select(*[_c(b) for b in by], "n_pos", "n_neg", auc.alias("roc_auc"))


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exact ROC area per group (ties across classes count one half)."""
    return auc_from_counts(score_counts(df, by, label, score), by, rows_per_bucket)


def auc_binned(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    width: float = 0.001,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Approximate ROC area from scores binned to ``width``.

    Pairs in the same bin count as ties, so the error is at most half the share
    of positive-negative pairs whose scores differ by less than ``width``.
    """
    binned = df.withColumn("_bin", F.floor(_c(score) / F.lit(width)).cast("double"))
    counts = score_counts(binned, by, label, "_bin")
    return auc_from_counts(counts, by, rows_per_bucket).withColumnRenamed("roc_auc", "auc_approx")


def _group_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*[_c(b) for b in by]).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N")
    )


def _join_groups(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        # Without groups the totals are a single row: broadcast it on a constant key.
        one = totals.withColumn("_g", F.lit(0))
        return df.withColumn("_g", F.lit(0)).join(F.broadcast(one), "_g").drop("_g")
    return df.join(totals, list(by), "inner")


def pr_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    counts: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exact precision-recall curve: a point per distinct score plus the end point.

    Columns: by..., threshold, tp, fp, precision, recall, and ``_ap_part`` (the
    point's share of average precision).  Groups without positives give no rows.
    """
    counts = counts if counts is not None else score_counts(df, by, label, score)
    scanned = _scan(counts, by, rows_per_bucket, sums=["pos", "neg"])
    totals = _group_totals(counts, by).where(F.col("_P") > 0)
    pts = _join_groups(scanned, totals, by).select(
        *[_c(b) for b in by],
        F.col("score").alias("threshold"),
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _ratio(F.col("cum_pos"), F.col("_P")).alias("recall"),
        (
            _ratio(F.col("pos"), F.col("_P"))
            * _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
        ).alias("_ap_part"),
    )
    ends = totals.select(
        *[_c(b) for b in by],
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
        F.lit(0.0).alias("_ap_part"),
    )
    return pts.unionByName(ends)


def average_precision(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    counts: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Uninterpolated step sum of precision over recall steps; NULL without positives."""
    counts = counts if counts is not None else score_counts(df, by, label, score)
    scanned = _scan(counts, by, rows_per_bucket, sums=["pos", "neg"])
    part = F.col("pos").cast("double") * _ratio(
        F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")
    )
    agg = scanned.groupBy(*[_c(b) for b in by]).agg(
        F.sum("pos").alias("_P"), F.sum(part).alias("_s")
    )
    return agg.select(
        *[_c(b) for b in by],
        F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"),
    )


def roc_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    score: str = "score",
    drop_intermediate: bool = True,
    counts: DataFrame | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exact ROC curve from the highest score down, starting at (+inf, 0, 0).

    An interior point is dropped when its step (added positives, added
    negatives) equals the step to the next point; the first and last points
    stay.  Groups missing a class give no rows.  Columns: by..., threshold, fpr,
    tpr and the internal ``_bucket`` (used to walk the curve in order).
    """
    counts = counts if counts is not None else score_counts(df, by, label, score)
    scanned = _scan(counts, by, rows_per_bucket, sums=["pos", "neg"], nxt=["pos", "neg"])
    if drop_intermediate:
        keep = F.col("next_pos").isNull() | (F.col("pos") != F.col("next_pos")) | (
            F.col("neg") != F.col("next_neg")
        )
        scanned = scanned.where(keep)
    totals = _group_totals(counts, by).where((F.col("_P") > 0) & (F.col("_N") > 0))
    pts = _join_groups(scanned, totals, by).select(
        *[_c(b) for b in by],
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), F.col("_N")).alias("fpr"),
        _ratio(F.col("cum_pos"), F.col("_P")).alias("tpr"),
        _c(BUCKET),
    )
    start = totals.select(
        *[_c(b) for b in by],
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(2**31 - 1).alias(BUCKET),
    )
    return pts.unionByName(start)


def curve_area(
    curve: DataFrame,
    by: Sequence[str] = (),
    x: str = "fpr",
    y: str = "tpr",
    order: str = "threshold",
    descending: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Trapezoid area under a curve walked in ``order``: sum of dx * (y + y_prev) / 2."""
    scanned = ordered_scan(
        curve, by, [order], prev=[x, y], descending=descending, rows_per_bucket=rows_per_bucket
    )
    piece = (_c(x) - F.col(f"prev_{x}")) * (_c(y) + F.col(f"prev_{y}")) / F.lit(2.0)
    return scanned.groupBy(*[_c(b) for b in by]).agg(
        F.coalesce(F.sum(piece), F.lit(0.0)).alias("area")
    )


# ---------------------------------------------------------------- fixed grids

_GRID = 100


def threshold_sweep(
    df: DataFrame, by: Sequence[str] = (), label: str = "label", score: str = "score"
) -> DataFrame:
    """TPR and FPR at thresholds k/100, k = 1..99, each counted independently.

    Each row falls in the bin of the largest k with score >= k/100 (0 below
    0.01), so the rows are read once and the 99 thresholds become running sums
    over at most 100 bins per group.  ``floor(score * 100)`` is corrected by an
    exact comparison with k/100, because the product can round across a bin
    edge.
    """
    s = F.greatest(F.lit(-1.0), F.least(F.lit(2.0), _c(score)))  # further out is all the same
    k0 = F.floor(s * F.lit(100.0)).cast("int")
    k1 = (
        F.when(s < k0.cast("double") / F.lit(100.0), k0 - 1)
        .when(s >= (k0 + 1).cast("double") / F.lit(100.0), k0 + 1)
        .otherwise(k0)
    )
    bin_col = F.greatest(F.lit(0), F.least(F.lit(_GRID - 1), k1))
    pos = is_positive(label)
    bins = df.groupBy(*[_c(b) for b in by], bin_col.alias("k")).agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")
    )
    totals = bins.groupBy(*[_c(b) for b in by]).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N")
    )
    grid = totals.select(
        *[_c(b) for b in by], "_P", "_N", F.explode(F.sequence(F.lit(1), F.lit(_GRID - 1))).alias("k")
    )
    joined = grid.join(bins, [*by, "k"], "left").fillna(0, ["pos", "neg"])
    w = (
        Window.partitionBy(*[_c(b) for b in by])
        .orderBy(F.col("k").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *[_c(b) for b in by],
        F.col("k").cast("int").alias("k"),
        (F.col("k") / F.lit(100.0)).alias("threshold"),
        _ratio(F.sum("pos").over(w), F.col("_P")).alias("tpr"),
        _ratio(F.sum("neg").over(w), F.col("_N")).alias("fpr"),
    )


def grid_area(sweep: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area of (0,0), the sweep points from k = 99 down to 1, then (1,1)."""
    w = Window.partitionBy(*[_c(b) for b in by]).orderBy(F.col("k").desc())
    prev_fpr = F.coalesce(F.lag("fpr").over(w), F.lit(0.0))
    prev_tpr = F.coalesce(F.lag("tpr").over(w), F.lit(0.0))
    pieces = sweep.select(
        *[_c(b) for b in by],
        "k",
        "fpr",
        "tpr",
        ((F.col("fpr") - prev_fpr) * (F.col("tpr") + prev_tpr) / 2.0).alias("_piece"),
    )
    last = (F.lit(1.0) - F.col("fpr")) * (F.lit(1.0) + F.col("tpr")) / 2.0
    return pieces.groupBy(*[_c(b) for b in by]).agg(
        (F.sum("_piece") + F.sum(F.when(F.col("k") == 1, last).otherwise(0.0))).alias("grid_area")
    )


def one_row(*frames: DataFrame) -> DataFrame:
    """Put single-row results side by side (each frame must hold exactly one row)."""
    out = frames[0].withColumn("_g", F.lit(0))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_g", F.lit(0))), "_g")
    return out.drop("_g")


def attach(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row result to every row of ``df`` (broadcast)."""
    one = single_row.withColumn("_g", F.lit(0))
    return df.withColumn("_g", F.lit(0)).join(F.broadcast(one), "_g").drop("_g")
