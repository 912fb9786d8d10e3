"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "income_records",
    "marriage_survey",
    "athlete_roster",
    "flower_measures",
    "digit_images",
    "model_scores",
    "coefficient_sets",
)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str, keys: list[str], rel=1e-9, abs_=1e-9):
    """Same columns, same row count and equal values row by row after sorting by keys."""
    got = df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))

    def rows(frame):
        out = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
        idx = [list(frame.columns).index(k) for k in keys]
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))

    g, w = rows(got), rows(want)
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), (a, b)
