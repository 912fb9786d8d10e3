"""Models checked by their mathematics: closed forms, NumPy solutions, brute force."""

from __future__ import annotations

import math
import os
import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclass.operators.descent import batch_descent
from tabclass.operators.kernel_svm import FourierFeatures, fit_rbf_svm
from tabclass.operators.linear import block_matrix, pack_block
from tabclass.plans import athlete as A
from tabclass.plans import digits as D
from tabclass.plans import flower as FL
from tabclass.plans import income as I
from tests.logistic_check import newton_l2


@pytest.fixture(scope="module")
def income_features(spark, sf001):
    fs = I.feature_set(spark, sf001)
    pdf = fs.frame.toPandas()
    return fs, pdf


def test_scaled_logistic_is_the_l2_optimum(spark, sf001, income_features):
    fs, pdf = income_features
    train = pdf[~pdf.is_test]
    want = newton_l2(train[fs.names].to_numpy(float), train["income"].to_numpy(float), 1.0, False)
    got = I.income_scaled_logistic(spark, sf001).toPandas().sort_values("position")
    assert list(got.term) == ["intercept", *fs.labels]
    np.testing.assert_allclose(got.coefficient.to_numpy(), want, rtol=1e-3, atol=1e-5)


def test_income_levels_that_differ_only_in_case(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/income_records.parquet")
    lower = F.when(F.col("record_id") % 3 == 0, F.lower("workclass")).otherwise(F.col("workclass"))
    rows.withColumn("workclass", lower).write.parquet(f"{scratch_dir}/income_records.parquet")
    fs = I.feature_set(spark, scratch_dir)
    assert len({label.lower() for label in fs.labels}) < len(set(fs.labels)) == len(fs.names)
    train = fs.frame.where(~F.col("is_test")).toPandas()
    want = newton_l2(train[fs.names].to_numpy(float), train["income"].to_numpy(float), 1.0, False)
    got = I.income_scaled_logistic(spark, scratch_dir).toPandas().sort_values("position")
    assert list(got.term) == ["intercept", *fs.labels]
    np.testing.assert_allclose(got.coefficient.to_numpy(), want, rtol=1e-3, atol=1e-5)
    assert I.income_holdout_entry(spark, scratch_dir).first().n_test > 0


def test_discriminant_matches_closed_form(spark, sf001, income_features):
    fs, pdf = income_features
    train = pdf[~pdf.is_test]
    x = train[fs.names].to_numpy(float)
    y = train["income"].to_numpy()
    classes = [0, 1]
    means = np.array([x[y == k].mean(axis=0) for k in classes])
    scatter = sum((x[y == k] - means[i]).T @ (x[y == k] - means[i]) for i, k in enumerate(classes))
    cov = scatter / (len(y) - 2)
    vals, vecs = np.linalg.eigh(cov)
    keep = vals >= 1e-10 * vals.max()
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    got = I.income_discriminant_fit(spark, sf001).toPandas()
    for i, k in enumerate(classes):
        rows = got[got.class_code == k].set_index("term")
        coef = inv @ means[i]
        np.testing.assert_allclose(rows.loc[fs.labels, "coefficient"].to_numpy(), coef, rtol=1e-6, atol=1e-8)
        icpt = -0.5 * means[i] @ inv @ means[i] + math.log((y == k).mean())
        assert rows.loc["intercept", "coefficient"] == pytest.approx(icpt, rel=1e-6, abs=1e-8)


def test_discriminant_prediction_follows_scores(spark, sf001):
    pred = I.income_predict_label(spark, sf001)
    assert pred.where(~F.col("predicted").isin(0, 1)).count() == 0
    acc = pred.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc > 0.7


def test_cached_indicators_take_a_bit_a_row():
    rng = np.random.default_rng(2)
    levels = (rng.random((5003, 60)) < 0.2) * 1.7 - 0.3
    x = np.column_stack([np.ones(5003), levels, rng.normal(size=(5003, 3)), rng.integers(0, 3, 5003)])
    block = pack_block(x)
    assert (block_matrix(block) == x).all() and len(pickle.dumps(block)) < x.nbytes / 8
    assert (block_matrix(pack_block(x[:1])) == x[:1]).all()


def test_rbf_svm_beats_the_majority_class(spark, sf001):
    pred = I.income_rbf_svm(spark, sf001).toPandas()
    majority = max(pred.label.mean(), 1 - pred.label.mean())
    assert (pred.label == pred.predicted).mean() >= majority


def test_fourier_features_approximate_the_kernel():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 6))
    ff = FourierFeatures.draw(6, 4000, gamma=1 / 6, seed=3)
    z = ff.of(x)
    approx = z @ z.T
    exact = np.exp(-(1 / 6) * ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    assert np.abs(approx - exact).max() < 0.08


def test_rbf_svm_reaches_the_least_hinge_loss(spark):
    """Made-up points inside and outside a ring; a slow descent in NumPy is the yardstick."""
    x = np.random.default_rng(5).normal(size=(600, 2))
    y = (np.hypot(*x.T) > 1.1).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": y}))
    svm = fit_rbf_svm(rows, ["a", "b"], "y", n_components=32, max_iter=40)
    z = svm.fourier.of(x)

    def cost(w, b):
        return 0.5 * w @ w + np.maximum(0, 1 - (2 * y - 1) * (z @ w + b)).sum()

    w, b, least = np.zeros(32), 0.0, np.inf
    for step in range(1, 20_001):  # plain subgradient steps on the same features
        wrong = (2 * y - 1) * ((2 * y - 1) * (z @ w + b) < 1)
        w, b = w + (wrong @ z - w) / (step + 100), b + wrong.sum() / (600 * (step + 100) ** 0.5)
        least = min(least, cost(w, b))
    assert cost(svm.weights, svm.intercept) <= 1.03 * least
    predicted = svm.predict(rows, ["y"]).toPandas()
    assert (predicted.y == predicted.predicted).mean() > 0.95


def test_rbf_svm_learns_from_many_rows(spark, monkeypatch):
    """Made-up points around a ring: the fit must not give up when the penalty is tiny beside the loss."""
    from tabclass.operators import kernel_svm

    monkeypatch.setattr(kernel_svm, "START_ROWS", 20_000, raising=False)
    points = spark.range(3_000_000, numPartitions=8).select(F.randn(1).alias("a"), F.randn(2).alias("b"))
    rows = points.withColumn("y", (F.hypot("a", "b") > 1.1).cast("int")).localCheckpoint()
    svm = fit_rbf_svm(rows, ["a", "b"], "y", n_components=16)
    predicted = svm.predict(rows.limit(20_000), ["y"])
    assert predicted.where("y = predicted").count() > 0.9 * 20_000


def test_classifier_comparison_shares_test_rows(spark, sf001):
    rows = {r.model: r for r in I.income_classifier_comparison(spark, sf001).collect()}
    assert set(rows) == {"discriminant", "logistic", "rbf_svm"}
    assert len({r.n_test for r in rows.values()}) == 1


def test_holdout_entry_laws(spark, sf001):
    r = I.income_holdout_entry(spark, sf001).first()
    assert r.tp + r.fp + r.fn + r.tn == r.n_test
    assert r.accuracy == pytest.approx((r.tp + r.tn) / r.n_test)
    assert 0.5 < r.roc_auc <= 1.0


def test_merging_loads_one_at_a_time_equals_all_at_once(spark, sf001):
    raw = I.records(spark, sf001)
    days = sorted(r[0] for r in I.load_days(raw).select("load_day").distinct().collect())
    cut = [days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1]]
    current = None
    staged = I.load_days(raw)
    for lo, hi in zip([None, *cut[1:]], cut[1:] + [None]):
        load = staged
        if lo is not None:
            load = load.where(F.col("load_day") >= lo)
        if hi is not None:
            load = load.where(F.col("load_day") < hi)
        current = I.merge_load(current, load.drop("load_day")).cache()
    whole = I.current_records(spark, sf001)
    assert current.exceptAll(whole).count() == 0 and whole.exceptAll(current).count() == 0
    again = I.merge_load(current, raw)
    assert again.exceptAll(current).count() == 0 and current.exceptAll(again).count() == 0


def test_upsert_table_is_versioned_and_idempotent(spark, sf001, scratch_dir):
    table = scratch_dir + "/current"
    first = I.upsert_income_records(spark, sf001, table_dir=table)
    second = I.upsert_income_records(spark, sf001, table_dir=table)
    assert I.latest_version(spark, table) == 0
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_descent_small_rows(spark):
    # Two made-up rows with one feature each.
    df = spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 0)], "id INT, x DOUBLE, y INT")
    wb, _ = batch_descent(df, ["x"], "y", rate=0.2, steps=1)
    assert wb == pytest.approx([0.0, -0.0125], abs=1e-12)


def test_batch_descent_distributed_equals_local(spark, sf001):
    df = FL.measured(spark, sf001)
    local, info = batch_descent(df, FL.MEASURES, "class", 0.2, 15)
    spread, info2 = batch_descent(df, FL.MEASURES, "class", 0.2, 15, local_rows=0)
    assert info["mode"] == "local" and info2["mode"] == "distributed"
    np.testing.assert_allclose(local, spread, rtol=1e-9)


def test_one_hot_positions_match_brute_force(spark, sf001):
    got = A.athlete_one_hot(spark, sf001).toPandas().set_index("athlete_id")
    rows = A.complete(A.athletes(spark, sf001)).toPandas().set_index("athlete_id")
    offset, expected = 0, {i: [] for i in rows.index}
    for c in A.ONE_HOT:
        values = rows[c]
        levels = sorted(v for v in values.dropna().unique())
        has_null = values.isna().any()
        rank = {v: i for i, v in enumerate(levels)}
        for i, v in values.items():
            expected[i].append(offset + (len(levels) if pd.isna(v) else rank[v]))
        offset += len(levels) + (1 if has_null else 0)
    assert set(got.index) == set(rows.index)
    for i, act in got["active"].items():
        assert list(act) == expected[i]
    assert (got["width"] == offset).all()


def test_tree_folds_and_grid(spark, sf001):
    cv = D.digit_tree_cross_validation(spark, sf001).orderBy("fold").toPandas()
    n = D.valid_images(spark, sf001).count()
    q, r = divmod(n, 5)
    assert list(cv.n_test) == [q + 1 if i < r else q for i in range(5)]
    grid = D.grid_search(spark, sf001, depths=[1, 3, 5]).orderBy("max_depth").toPandas()
    depth5 = grid[grid.max_depth == 5].iloc[0]
    np.testing.assert_allclose([depth5[f"split{i}"] for i in range(5)], cv.accuracy.to_numpy())
    assert depth5.mean_accuracy == pytest.approx(cv.accuracy.mean())
    assert depth5.std_accuracy == pytest.approx(cv.accuracy.std(ddof=0))
    assert grid.sort_values("mean_accuracy", ascending=False).iloc[0]["rank"] == 1


def test_tree_predicts_digits(spark, sf001):
    pred = D.digit_tree_fit(spark, sf001).toPandas()
    assert pred.predicted.between(0, 9).all()
    assert (pred.target == pred.predicted).mean() > 0.4


def test_descent_loss_falls(spark, sf001):
    df = FL.measured(spark, sf001)
    _, binfo = batch_descent(df, FL.MEASURES, "class", 0.2, 200)
    assert binfo["loss_history"][-1] < binfo["loss_history"][0]


def test_upsert_applies_a_later_load(spark, sf001, scratch_dir):
    raw = I.records(spark, sf001)
    cut = raw.approxQuantile("record_id", [0.5], 0.0)[0]
    early = os.path.join(scratch_dir, "early")
    raw.where(F.col("record_id") <= cut).write.parquet(f"{early}/income_records.parquet")
    table = os.path.join(scratch_dir, "current")
    I.upsert_income_records(spark, early, table_dir=table)
    merged = I.upsert_income_records(spark, sf001, table_dir=table)
    assert I.latest_version(spark, table) == 1
    whole = I.current_records(spark, sf001)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
