"""The income model over time, and trees read at several depths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators.encoding import Dummies, Standardizer
from tabclass.operators.scaled_logistic import ScaledLogistic
from tabclass.operators.selection import FOLD, accuracy_by_depth, fit_tree, grid_summary, read_nodes
from tabclass.plans import digits as D
from tabclass.plans import income as I
from tabclass.plans import income_monitoring as IM
from tabclass.plans import survey as SV


def test_monthly_models_know_only_the_past(spark, sf0001, scratch_dir):
    whole = {r.month: r for r in IM.income_monthly_retraining(spark, sf0001, f"{scratch_dir}/runs").collect()}
    versions = I.valid_versions(spark, sf0001).toPandas()
    versions["month"] = versions.loaded_at.dt.to_period("M").dt.start_time.dt.date
    first = versions.sort_values("loaded_at").drop_duplicates("record_id").groupby("month").size()
    for month, row in whole.items():
        assert row.n_test == first[month]
        assert row.n_train == versions[versions.month < month].record_id.nunique()
        assert row.accuracy > 0.6 and row.roc_auc > 0.6
    assert len(whole) == (first.index > min(versions.month)).sum()
    scores = spark.read.parquet(f"{scratch_dir}/runs/scores")
    assert scores.count() == scores.select("month", "record_id").distinct().count() == sum(r.n_test for r in whole.values())

    months = sorted(whole)
    early = spark.read.parquet(f"{sf0001}/income_records.parquet").where(IM.load_month() <= F.lit(months[1]))
    early.write.parquet(f"{scratch_dir}/income_records.parquet")
    for row in IM.income_monthly_retraining(spark, scratch_dir).collect():
        assert row[:3] == whole[row.month][:3]
        assert row.roc_auc == pytest.approx(whole[row.month].roc_auc, rel=2e-3)


def test_saved_model_scores_as_the_features_do(spark, sf0001, scratch_dir):
    rows, model = IM.fitted(spark, sf0001)
    model.save(spark, f"{scratch_dir}/model")
    wanted = {r.term: r.coefficient for r in I.income_scaled_logistic(spark, sf0001).collect()}
    for term in model.terms:
        name = "intercept" if term.column is None else term.column + (f"_{term.level}" if term.level is not None else "")
        assert term.coefficient == pytest.approx(wanted[name], abs=1e-6)
    fs = I.feature_set(spark, sf0001)
    plain = fs.frame.select("record_id", I._scaled_logistic(fs).score().alias("plain"))
    loaded = ScaledLogistic.load(spark, f"{scratch_dir}/model")
    both = rows.select("record_id", loaded.score().alias("score")).join(plain, "record_id").toPandas()
    np.testing.assert_allclose(both.score, both.plain, atol=1e-6)


def test_errors_by_level_have_the_same_sums_for_every_column(spark, sf0001):
    found = IM.income_errors_by_level(spark, sf0001).toPandas()
    sums = found.groupby("column_name")[["n_test", "n_pos", "tp", "fp", "fn", "tn"]].sum()
    assert len(sums) == 7 and (sums == sums.iloc[0]).all().all()
    rows, model = IM.fitted(spark, sf0001)
    tests = rows.where("is_test").select("sex", "income", (model.score() > 0.5).cast("int").alias("guess")).toPandas()
    for row in found[found.column_name == "sex"].itertuples():
        own = tests[tests.sex == row.level]
        assert row.accuracy == pytest.approx((own.income == own.guess).mean())
        assert row.tp == ((own.income == 1) & (own.guess == 1)).sum()


def test_importance_and_learning_curve_end_at_the_whole_model(spark, sf0001):
    importance = {r.column_name: r for r in IM.income_column_importance(spark, sf0001).collect()}
    assert len(importance) == 12 and len({r.roc_auc for r in importance.values()}) == 1
    curve = sorted(IM.income_learning_curve(spark, sf0001).collect())
    assert [r.train_share for r in curve] == [0.0625, 0.125, 0.25, 0.5, 1.0]
    assert curve[-1].test_auc == pytest.approx(importance["age"].roc_auc, rel=1e-6)
    assert [r.n_train for r in curve] == sorted(r.n_train for r in curve)
    rows, model = IM.fitted(spark, sf0001)
    tests = rows.where("is_test").select("income", model.without("education").score().alias("score")).toPandas()
    gap = tests.score[tests.income == 1].to_numpy()[:, None] - tests.score[tests.income == 0].to_numpy()
    assert importance["education"].roc_auc_without == pytest.approx(((gap > 0) + 0.5 * (gap == 0)).mean(), rel=1e-6)


def test_one_deep_tree_equals_separate_fits(spark, sf0001):
    rows = D._folded(spark, sf0001).cache()
    train, test = rows.where(F.col(FOLD) != 0), rows.where(F.col(FOLD) == 0)
    depths = [1, 3, 5, 9, 19]
    nodes = read_nodes(spark, fit_tree(train, 19))
    found = {r.max_depth: r.accuracy for r in accuracy_by_depth(nodes, test, depths).collect()}
    for depth in depths:
        own = fit_tree(train, depth).transform(test).agg(F.avg((F.col("prediction") == F.col("label")).cast("int")))
        assert found[depth] == pytest.approx(own.first()[0], abs=1e-12)
    rows.unpersist()


def test_equal_means_share_a_rank(spark):
    scores = [0.1, 0.2, 0.3, 0.7, 0.77]
    rows = [(depth, fold, scores[(fold * step) % 5]) for depth, step in [(1, 1), (2, 2), (3, 3)] for fold in range(5)]
    rows += [(4, fold, 0.2) for fold in range(5)]
    table = spark.createDataFrame(rows, "max_depth int, fold int, accuracy double")
    assert {r.max_depth: r["rank"] for r in grid_summary(table, range(5)).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_regularisation_curves_have_the_areas_compared(spark, sf0001):
    areas = {(r.feature_set, r.setting): r.roc_auc for r in SV.survey_regularization_comparison(spark, sf0001).collect()}
    curves = SV.survey_regularization_curves(spark, sf0001).toPandas()
    assert len(areas) == 6
    for key, curve in curves.groupby(["feature_set", "setting"]):
        curve = curve.sort_values("threshold", ascending=False)
        assert tuple(curve[["fpr", "tpr"]].iloc[0]) == (0, 0) and tuple(curve[["fpr", "tpr"]].iloc[-1]) == (1, 1)
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(areas[key], rel=1e-3)


def test_scaling_of_indicators_follows_from_level_counts(spark):
    rows = spark.createDataFrame(
        [(float(i * i), "ab"[i % 2] if i % 5 else None, "same") for i in range(40)], "x double, kind string, all string"
    )
    dummies = Dummies.fit(rows, ["kind", "all"])
    wide = rows.select("x", *dummies.indicators(["k0", "k1", "k2"]))
    wanted, got = Standardizer.fit(wide, ["x", "k0", "k1", "k2"]), dummies.scaler(rows, ["x"], ["k0", "k1", "k2"])
    assert got.means == pytest.approx(wanted.means) and got.scales == pytest.approx(wanted.scales)
