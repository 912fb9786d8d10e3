"""Survey jobs: validation, splits and fits, checked against DuckDB and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabclass.plans import survey as S
from tests.logistic_check import l1_kkt_violation, l1_objective, l1_polish, newton_l2

SQL_CASES = [
    (S.ingest_marriage_survey, "valid_survey_responses", ["respondent_id"]),
    (S.survey_feature_vectors, "survey_feature_arrays", ["respondent_id"]),
    (S.holdout_assignment, "survey_holdout_flags", ["respondent_id"]),
    (S.holdout_exact_size, "survey_exact_holdout_flags", ["respondent_id"]),
    (S.survey_linear_scores, "survey_fixed_scores", ["respondent_id"]),
    (S.survey_head, "survey_first_rows", ["respondent_id"]),
    (S.profile_columns, "survey_column_profile", ["position"]),
]


def test_quarantine_names_first_failing_column(spark, sf001, scratch_dir):
    from tabclass.operators import quality as Q

    out = scratch_dir + "/survey"
    valid = S.ingest_marriage_survey(spark, sf001, out_dir=out)
    table = spark.read.parquet(out)
    quarantined = table.where(F.col(Q.STATUS) == "quarantine")
    total = S.survey(spark, sf001).count()
    assert valid.count() + quarantined.count() == total
    reasons = {r[0] for r in quarantined.select(Q.REASON).distinct().collect()}
    assert reasons <= set(S.ANSWERS) | {S.LABEL}
    assert quarantined.where(F.col(Q.REASON).isNull()).count() == 0


def test_exact_holdout_size(spark, sf001):
    df = S.holdout_exact_size(spark, sf001)
    n = df.count()
    assert df.where("is_test").count() == math.ceil(0.3 * n)


def _training_arrays(spark, sf):
    train = S._split(spark, sf).where(~F.col("is_test")).select(S.LABEL, *S.ANSWERS).toPandas()
    return train[S.ANSWERS].to_numpy(float), train[S.LABEL].to_numpy(float)


def _coef(df, c=None):
    rows = df.collect() if c is None else df.where(F.col("c") == c).collect()
    return np.array([r.coefficient for r in sorted(rows, key=lambda r: r.position)])


def test_default_fit_is_the_l2_optimum(spark, sf001):
    X, y = _training_arrays(spark, sf001)
    got = _coef(S.survey_logistic_fit(spark, sf001))
    want = newton_l2(X, y, 1.0, penalize_intercept=False)
    np.testing.assert_allclose(got, want, rtol=1e-3, atol=1e-5)


def test_penalised_intercept_l2_fits(spark, sf001):
    X, y = _training_arrays(spark, sf001)
    fits = S.survey_logistic_l2(spark, sf001)
    for c in (0.01, 1.0):
        want = newton_l2(X, y, c, penalize_intercept=True)
        np.testing.assert_allclose(_coef(fits, c), want, rtol=1e-3, atol=1e-5)


def test_l1_fit_meets_optimality_conditions(spark, sf001):
    X, y = _training_arrays(spark, sf001)
    coef = _coef(S.survey_logistic_l1(spark, sf001))
    assert l1_kkt_violation(X, y, 0.01, coef) < 1e-2
    best = l1_polish(X, y, 0.01, coef)
    assert np.all(np.sign(best[np.abs(coef) > 1e-9]) == np.sign(coef[np.abs(coef) > 1e-9]))
    assert l1_kkt_violation(X, y, 0.01, best) < 1e-8
    got, low = l1_objective(X, y, 0.01, coef), l1_objective(X, y, 0.01, best)
    assert got <= low * (1 + 1e-6)


def test_predicted_scores_follow_the_fit(spark, sf001):
    coef = _coef(S.survey_logistic_fit(spark, sf001))
    scored = S.survey_predict_score(spark, sf001).toPandas().set_index("respondent_id")
    raw = S.valid_survey(spark, sf001).toPandas().set_index("respondent_id").loc[scored.index]
    z = coef[0] + raw[S.ANSWERS].to_numpy(float) @ coef[1:]
    np.testing.assert_allclose(scored["score"].to_numpy(), 1 / (1 + np.exp(-z)), rtol=1e-9)


def test_reports_are_consistent(spark, sf001):
    rep = S.survey_holdout_report(spark, sf001).first()
    assert rep.tp + rep.fp + rep.fn + rep.tn == rep.n_test
    pr = S.survey_pr_report(spark, sf001).toPandas()
    pts = pr[pr.threshold.notna()].sort_values("threshold", ascending=False)
    recalls = pts.recall.to_numpy()
    assert np.all(np.diff(recalls) >= -1e-15)
    steps = np.diff(np.concatenate([[0.0], recalls]))
    assert (steps * pts.precision.to_numpy()).sum() == pytest.approx(rep.average_precision, rel=1e-9)
    sweep = S.survey_threshold_sweep_report(spark, sf001).toPandas().sort_values("k")
    assert np.all(np.diff(sweep.tpr) <= 1e-15) and np.all(np.diff(sweep.fpr) <= 1e-15)
    assert sweep.exact_area.iloc[0] == pytest.approx(rep.roc_auc, rel=1e-12)
    comp = {r.feature_set: r for r in S.survey_feature_set_comparison(spark, sf001).collect()}
    assert comp["all"].roc_auc == pytest.approx(rep.roc_auc, rel=1e-9)
    for r in comp.values():
        assert r.trapezoid_area == pytest.approx(r.roc_auc, abs=1e-9)


def test_repeated_holdout_seed_zero_matches_report(spark, sf001):
    rows = {r.seed: r for r in S.survey_repeated_holdout(spark, sf001).collect()}
    assert sorted(rows) == list(range(10))
    scored = S.survey_predict_score(spark, sf001)
    acc0 = scored.select(F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    assert rows[0].accuracy == pytest.approx(acc0, rel=1e-12)


def test_shared_pass_fits_equal_separate_fits(spark, sf001):
    from tabclass.operators.linear import FitSpec, fit_logistic, fit_logistic_many

    df = S._split(spark, sf001).withColumn("_train", ~F.col("is_test"))
    specs = [
        FitSpec(S.ANSWERS, 1.0, "l2", False, rows="_train"),
        FitSpec(["age", "children"], 0.01, "l1", True, rows="_train"),
        FitSpec(S.ANSWERS[:3], 0.5, "l2", True),
    ]
    together = fit_logistic_many(df, specs, S.LABEL)
    for spec, model in zip(specs, together):
        rows = df.where(F.col(spec.rows)) if spec.rows else df
        alone = fit_logistic(rows, spec.features, S.LABEL, spec.C, spec.penalty, spec.penalize_intercept)
        np.testing.assert_allclose(
            [model.intercept, *model.weights], [alone.intercept, *alone.weights], rtol=1e-7, atol=1e-9
        )


def test_both_block_reductions_agree(spark, sf001, monkeypatch):
    from tabclass.operators import linear

    train = S._split(spark, sf001).where(~F.col("is_test"))
    direct = linear.fit_logistic(train, S.ANSWERS, S.LABEL)
    monkeypatch.setattr(linear, "DIRECT_REDUCE_LIMIT", 0)
    shuffled = linear.fit_logistic(train, S.ANSWERS, S.LABEL)
    np.testing.assert_allclose(
        [direct.intercept, *direct.weights], [shuffled.intercept, *shuffled.weights], rtol=1e-9, atol=1e-12
    )
