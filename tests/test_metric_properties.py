"""Property checks of the exact curve metrics on random small inputs with ties."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabclass.operators import metrics as M

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=12).map(lambda v: v / 12.0),
        st.integers(min_value=0, max_value=2),
    ),
    min_size=1,
    max_size=60,
)


def _brute(rows):
    out = {}
    for g in sorted({r[0] for r in rows}):
        s = np.array([r[1] for r in rows if r[0] == g])
        y = np.array([r[2] for r in rows if r[0] == g])
        pos, neg = s[y == 1], s[y != 1]
        auc = None
        if len(pos) and len(neg):
            d = pos[:, None] - neg[None, :]
            auc = ((d > 0).sum() + 0.5 * (d == 0).sum()) / d.size
        ap = None
        if len(pos):
            ap = 0.0
            for t in sorted(set(s), reverse=True):
                tp = ((s >= t) & (y == 1)).sum()
                fp = ((s >= t) & (y != 1)).sum()
                ap += ((s == t) & (y == 1)).sum() / len(pos) * tp / (tp + fp)
        out[g] = (auc, ap)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, bucket=st.integers(min_value=1, max_value=8))
def test_exact_metrics_match_pair_counting(spark, rows, bucket):
    df = spark.createDataFrame(rows, "g STRING, score DOUBLE, label INT")
    want = _brute(rows)
    counts = M.score_counts(df, ["g"])
    auc = {r.g: r.roc_auc for r in M.auc_from_counts(counts, ["g"], rows_per_bucket=bucket).collect()}
    ap = {r.g: r.average_precision for r in M.average_precision(df, ["g"], counts=counts, rows_per_bucket=bucket).collect()}
    curve = M.roc_curve(df, ["g"], counts=counts, rows_per_bucket=bucket)
    area = {r.g: r.area for r in M.curve_area(curve, ["g"], rows_per_bucket=bucket).collect()}
    for g, (w_auc, w_ap) in want.items():
        if w_auc is None:
            assert auc[g] is None and g not in area
        else:
            assert auc[g] == pytest.approx(w_auc, abs=1e-12)
            assert area[g] == pytest.approx(w_auc, abs=1e-12)
        if w_ap is None:
            assert ap[g] is None
        else:
            assert ap[g] == pytest.approx(w_ap, abs=1e-12)
