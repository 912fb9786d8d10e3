"""Jobs without reference SQL, checked against plain pandas/NumPy computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabclass.functions import unit_hash
from tabclass.plans import athlete as A
from tabclass.plans import flower as FL
from tabclass.plans import income as I
from tabclass.plans import scores as S
from tabclass.plans import survey as SV
from tests.logistic_check import newton_l2


def _pair_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pos, neg = scores[labels == 1], scores[labels != 1]
    diff = pos[:, None] - neg[None, :]
    return ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / diff.size


def test_common_case_comparison(spark, sf001):
    got = S.score_model_comparison_common_cases(spark, sf001).toPandas().set_index("model_name")
    ev = S._events(spark, sf001, "case_id").toPandas()
    ev["ok"] = (ev.score > 0.5) == (ev.label == 1)
    ref = ev[ev.model_name == "champion"]
    for model, g in ev[ev.model_name != "champion"].groupby("model_name"):
        shared = set(g.case_id) & set(ref.case_id)
        row = got.loc[model]
        assert row.n_common_cases == len(shared)
        mine = g[g.case_id.isin(shared)]
        theirs = ref[ref.case_id.isin(shared)]
        assert row.model_events == len(mine) and row.champion_events == len(theirs)
        assert row.model_accuracy == pytest.approx(mine.ok.mean())
        assert row.champion_accuracy == pytest.approx(theirs.ok.mean())


def test_survey_level_indicators(spark, sf001):
    got = SV.survey_age_children_dummies(spark, sf001).toPandas().set_index("respondent_id")
    valid = SV.valid_survey(spark, sf001).toPandas().set_index("respondent_id")
    want = pd.get_dummies(valid[["age", "children"]], columns=["age", "children"]).astype(int)
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got.sort_index(), want.sort_index(), check_dtype=False)


def test_income_indicators(spark, sf001):
    got = I.income_dummies(spark, sf001).toPandas().set_index("record_id").sort_index()
    cur = I.current_records(spark, sf001).toPandas().set_index("record_id").sort_index()
    text = [c for c in I.COLUMNS if c in I.TEXT]
    assert list(got.columns[: len(cur.columns) - len(text)]) == [c for c in cur.columns if c not in text]
    for c in text:
        for level in sorted(cur[c].dropna().unique()):
            np.testing.assert_array_equal(got[f"{c}_{level}"].to_numpy(), (cur[c] == level).astype(int).to_numpy())


def test_athlete_classifier_against_numpy(spark, sf001, scratch_dir):
    row = A.athlete_sex_classifier(spark, sf001, out_dir=scratch_dir).first()
    rows = A.classifier_rows(spark, sf001).select(
        "*", (unit_hash(0, "athlete_id") < 0.3).alias("is_test")
    ).toPandas()
    train, test = rows[~rows.is_test], rows[rows.is_test]
    w = newton_l2(train[A.FEATURES].to_numpy(float), train.sex_code.to_numpy(float), 1.0, False)
    z = w[0] + test[A.FEATURES].to_numpy(float) @ w[1:]
    assert row.n_rows == len(rows) and row.n_test == len(test)
    assert row.n_pos == int((test.sex_code == 1).sum())
    assert row.roc_auc == pytest.approx(_pair_auc(test.sex_code.to_numpy(), z), rel=1e-3)
    curve = spark.read.parquet(f"{scratch_dir}/roc_curve").toPandas()
    assert curve.fpr.between(0, 1).all() and curve.tpr.max() == 1.0


def _descended(rows):
    x = np.hstack([np.ones((len(rows), 1)), rows[FL.MEASURES].to_numpy(float)])
    y = rows["class"].to_numpy(float)
    w = np.zeros(5)
    for _ in range(1000):
        p = 1 / (1 + np.exp(-(x @ w)))
        w = w + 0.2 * ((y - p) * p * (1 - p)) @ x / len(y)
    return w


def test_batch_descent_against_numpy(spark, sf001):
    got = FL.flower_batch_descent(spark, sf001).toPandas().sort_values("position").coefficient.to_numpy()
    np.testing.assert_allclose(got, _descended(FL.measured(spark, sf001).toPandas()), rtol=1e-6)


def test_model_comparison_uses_the_same_test_rows(spark, sf001):
    got = {r.method: r for r in FL.flower_model_comparison(spark, sf001).collect()}
    assert set(got) == {"fixed_v1", "descent", "logistic"}
    scored = FL.flower_linear_scores(spark, sf001).select(
        "*", (unit_hash(0, "flower_id") < 0.3).alias("is_test")
    ).toPandas()
    test = scored[scored.is_test]
    fixed = ((test.score > 0.5).astype(int) == test["class"]).mean()
    assert got["fixed_v1"].n_test == len(test)
    assert got["fixed_v1"].accuracy == pytest.approx(fixed)
    assert got["descent"].n_test == got["logistic"].n_test == len(test)
    rows = FL.measured(spark, sf001).select("*", (unit_hash(0, "flower_id") < 0.3).alias("is_test")).toPandas()
    train, test = rows[~rows.is_test], rows[rows.is_test]
    y, x = train["class"].to_numpy(float), train[FL.MEASURES].to_numpy(float)
    for method, w in (("descent", _descended(train)), ("logistic", newton_l2(x, y, 1.0, False))):
        right = (w[0] + test[FL.MEASURES].to_numpy(float) @ w[1:] > 0) == (test["class"] == 1)
        assert got[method].accuracy == pytest.approx(right.mean())
