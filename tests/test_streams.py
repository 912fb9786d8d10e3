"""Streaming jobs survive stops and restarts: nothing lost, nothing written twice."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tabclass.plans import reference_sql
from tabclass.plans.survey import valid_survey
from tabclass.streaming import scores as SS
from tests.oracle import assert_matches_sql, duckdb_frame


def _split_into_files(src: str, dest: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in arrival (row) order, not yet visible."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f".part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _publish(path: str) -> None:
    """Make a staged file visible to the stream (files starting with '.' are hidden)."""
    d, name = os.path.split(path)
    os.rename(path, os.path.join(d, name[1:]))


def test_score_ingest_restarts_exactly_once(spark, sf001, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    staged = _split_into_files(f"{sf001}/model_scores.parquet", inbox, 6)
    table, ck = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ck")
    # three separate runs, each picking up what arrived since the last stop
    for batch in (staged[:2], staged[2:5], staged[5:]):
        for p in batch:
            _publish(p)
        SS.ingest_scores(spark, inbox, table, ck, max_files_per_trigger=1)
    # a restart with nothing new changes nothing
    SS.ingest_scores(spark, inbox, table, ck, max_files_per_trigger=1)
    events = SS.read_events(spark, table)
    assert_matches_sql(events, reference_sql("distinct_scoring_events"), sf001, ["score_id"])

    out, ck2 = os.path.join(scratch_dir, "confusion"), os.path.join(scratch_dir, "ck2")
    SS.confusion_by_model_hour(spark, table, out, ck2)
    SS.confusion_by_model_hour(spark, table, out, ck2)
    got = spark.read.parquet(out).select("model_name", "window_start", "tp", "fp", "fn", "tn", "n_late")
    assert_matches_sql(got, reference_sql("confusion_by_model_hour"), sf001, ["model_name", "window_start"])


def test_auc_stream_stays_within_its_bound(spark, sf001, scratch_dir):
    got = SS.stream_auc_by_model_day_approx(spark, sf001, base_dir=scratch_dir).toPandas()
    events = duckdb_frame(
        "SELECT DISTINCT score_id, model_name, label, score, (scored_at AT TIME ZONE 'UTC')::DATE AS day "
        "FROM model_scores WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL",
        sf001,
    )
    events["day"] = events["day"].astype(str).str[:10]
    got["day"] = got["day"].astype(str)
    assert len(got) == events.groupby(["model_name", "day"]).ngroups
    for (model, day), g in events.groupby(["model_name", "day"]):
        row = got[(got.model_name == model) & (got.day == day)].iloc[0]
        pos = g.score[g.label == 1].to_numpy()
        neg = g.score[g.label != 1].to_numpy()
        assert (row.n_pos, row.n_neg) == (len(pos), len(neg))
        if len(pos) == 0 or len(neg) == 0:
            assert row.auc_approx is None or row.auc_approx != row.auc_approx
            continue
        diff = pos[:, None] - neg[None, :]
        exact = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / diff.size
        near = (abs(diff) < 0.001).mean()
        assert abs(row.auc_approx - exact) <= near / 2 + 1e-9


def test_bounded_dedupe_on_an_ordered_feed(spark, sf001, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    staged = _split_into_files(f"{sf001}/model_scores.parquet", inbox, 5)
    table, ck = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ck")
    for p in staged:
        _publish(p)
    SS.ingest_scores(spark, inbox, table, ck, max_files_per_trigger=1, repeat_window="1 day")
    events = SS.read_events(spark, table)
    assert_matches_sql(events, reference_sql("distinct_scoring_events"), sf001, ["score_id"])
