"""Score-log jobs against DuckDB, and the metric operators on small hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabclass.operators import metrics as M
from tabclass.plans import scores as S

CASES = [
    (S.score_accuracy_by_model, "accuracy_by_model", ["model_name"]),
    (S.score_confusion_by_model, "confusion_by_model", ["model_name"]),
    (S.score_roc_auc_by_model, "roc_auc_by_model", ["model_name"]),
    (S.score_roc_trapezoid_by_model, "roc_trapezoid_by_model", ["model_name"]),
    (S.score_average_precision_by_model, "average_precision_by_model", ["model_name"]),
    (S.score_pr_curve_by_model, "pr_curve_by_model", ["model_name", "threshold"]),
    (S.score_roc_curve_by_model, "roc_curve_by_model", ["model_name", "threshold"]),
    (S.score_threshold_sweep_by_model, "threshold_sweep_by_model", ["model_name", "k"]),
    (S.score_squared_error_by_model, "squared_error_by_model", ["model_name"]),
    (S.score_label_balance_by_model, "label_balance_by_model_seed", ["model_name", "run_seed"]),
    (S.score_late_arrivals_by_model, "late_arrivals_by_model_day", ["model_name", "day"]),
    (S.score_validation_report, "validation_report_by_model", ["model_name"]),
    (S.apply_threshold, "predictions_at_half", ["score_id"]),
    (S.score_daily_auc_by_model, "daily_roc_auc_by_model", ["model_name", "day"]),
    (S.score_metrics_by_seed, "metrics_by_model_seed", ["model_name", "run_seed"]),
    (S.score_seed_summary, "seed_accuracy_summary", ["model_name"]),
    (S.score_curve_comparison, "roc_grid_comparison_by_model", ["model_name"]),
]


def _small(spark):
    # Ten scored rows with a tie across classes and a score of exactly 0.5.
    scores = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]
    labels = [1, 1, 0, 1, 0, 0, 0, 1, 0, 0]
    return spark.createDataFrame(
        [(i + 1, s, y) for i, (s, y) in enumerate(zip(scores, labels))], "id INT, score DOUBLE, label INT"
    )


def test_small_point_metrics(spark):
    df = _small(spark)
    assert M.accuracy(df).first()["accuracy"] == pytest.approx(0.8)
    c = M.confusion(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 2, 1, 4)
    assert c.accuracy == pytest.approx(0.7) and c.precision == pytest.approx(0.6)


def test_small_curves(spark):
    df = _small(spark)
    assert M.average_precision(df).first()[0] == pytest.approx(0.729167, abs=1e-6)
    auc = M.roc_auc(df).first()
    assert auc.roc_auc == pytest.approx(0.770833, abs=1e-6)
    curve = M.roc_curve(df)
    kept = sorted((r.threshold for r in curve.collect()), reverse=True)
    assert kept == [math.inf, 0.9, 0.8, 0.6, 0.3, 0.2, 0.05]
    assert M.curve_area(curve).first().area == pytest.approx(auc.roc_auc, abs=1e-12)
    sweep = {r.k: (r.tpr, r.fpr) for r in M.threshold_sweep(df).collect()}
    assert sweep[1] == pytest.approx((1.0, 1.0))
    assert sweep[50] == pytest.approx((0.75, 1 / 3))
    assert sweep[99] == pytest.approx((0.0, 0.0))


def test_curves_are_exact_across_many_buckets(spark):
    # Force a bucket per few rows so running sums cross many bucket edges.
    rows = [(i, ((i * 7919) % 1000) / 1000.0, int((i * 31) % 3 == 0), "m" + str(i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id INT, score DOUBLE, label INT, model_name STRING")
    counts = M.score_counts(df, ["model_name"])
    fine = M.auc_from_counts(counts, ["model_name"], rows_per_bucket=37).orderBy("model_name").collect()
    whole = M.auc_from_counts(counts, ["model_name"]).orderBy("model_name").collect()
    for a, b in zip(fine, whole):
        assert a.roc_auc == pytest.approx(b.roc_auc, abs=1e-12)
    curve_fine = M.roc_curve(df, ["model_name"], counts=counts, rows_per_bucket=37)
    curve_whole = M.roc_curve(df, ["model_name"], counts=counts)
    assert curve_fine.drop("_bucket").exceptAll(curve_whole.drop("_bucket")).count() == 0
    area = M.curve_area(curve_fine, ["model_name"], rows_per_bucket=11).orderBy("model_name").collect()
    for a, b in zip(area, whole):
        assert a.area == pytest.approx(b.roc_auc, abs=1e-12)


def test_auc_unchanged_by_increasing_transform(spark):
    df = _small(spark)
    base = M.roc_auc(df).first().roc_auc
    moved = M.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3) - 7)).first().roc_auc
    assert moved == pytest.approx(base, abs=1e-15)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "score DOUBLE, label INT")
    assert M.roc_auc(df).first().roc_auc is None
    assert M.roc_curve(df).count() == 0


def test_sweep_takes_scores_far_out_of_range(spark):
    df = spark.createDataFrame([(1, 3e9), (0, -3e9), (1, 0.5)], "label int, score double")
    sweep = {r.k: (r.tpr, r.fpr) for r in M.threshold_sweep(df).collect()}
    assert sweep[1] == (1.0, 0.0) and sweep[99] == (0.5, 0.0)
