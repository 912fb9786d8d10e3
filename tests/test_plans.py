"""Plan properties: pushdown, pruning, no Python in scoring and metrics, partition independence."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.operators import metrics as M
from tabclass.plans import scores as S
from tabclass.plans import survey as SV

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_score_events_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(S._events(spark, sf001))
    assert "PushedFilters: [IsNotNull(score), IsNotNull(label)]" in plan
    assert "ReadSchema: struct<score_id:bigint,model_name:string,label:int,score:double>" in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    [S.score_roc_auc_by_model, S.score_roc_curve_by_model, S.score_confusion_by_model, S.score_threshold_sweep_by_model],
)
def test_metric_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_linear_scoring_stays_in_the_jvm(spark, sf001):
    plan = _plan(SV.survey_linear_scores(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "* Project" in plan  # the scoring projection runs inside whole-stage codegen


def test_metrics_do_not_depend_on_partitioning(spark, sf001):
    events = S._events(spark, sf001, "run_seed").cache()
    base = {r.model_name: r.roc_auc for r in M.roc_auc(events.repartition(1), ["model_name"]).collect()}
    spread = M.roc_auc(events.repartition(13, "score").orderBy(F.rand(3)), ["model_name"], rows_per_bucket=500)
    for r in spread.collect():
        assert r.roc_auc == pytest.approx(base[r.model_name], abs=1e-12)
    ap1 = {r[0]: r[1] for r in M.average_precision(events.repartition(3), ["model_name"]).collect()}
    ap2 = {r[0]: r[1] for r in M.average_precision(events.repartition(17), ["model_name"], rows_per_bucket=300).collect()}
    for k, v in ap1.items():
        assert ap2[k] == pytest.approx(v, abs=1e-12)
    events.unpersist()


def test_binned_auc_stays_within_its_bound(spark, sf0001):
    got = {r.model_name: r for r in S.score_auc_approx_by_model(spark, sf0001).collect()}
    events = S._events(spark, sf0001).toPandas()
    assert set(got) == set(events.model_name)
    for model, g in events.groupby("model_name"):
        pos = g.score[g.label == 1].to_numpy()
        neg = g.score[g.label != 1].to_numpy()
        row = got[model]
        assert (row.n_pos, row.n_neg) == (len(pos), len(neg))
        if len(pos) == 0 or len(neg) == 0:
            assert row.auc_approx is None
            continue
        diff = pos[:, None] - neg[None, :]
        exact = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / diff.size
        near = (np.abs(diff) < 0.001).mean()
        assert abs(row.auc_approx - exact) <= near / 2 + 1e-9
