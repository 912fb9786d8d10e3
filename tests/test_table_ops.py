"""Readers and table operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tabclass.functions import unit_hash
from tabclass.operators.encoding import Dummies, dummies_auto, label_encode, one_hot_positions
from tabclass.operators.split import holdout_exact, kfold_contiguous
from tabclass.operators.table import drop_columns, missing_rows, not_equal, profile, recode
from tabclass.sources import expand_array, read_csv


def test_csv_keeps_text_and_sets_bad_rows_apart(spark, scratch_dir):
    """The rows are made up to hold quotes, line breaks, tokens and values that don't parse."""
    path = os.path.join(scratch_dir, "rows.csv")
    with open(path, "w", newline="") as f:
        f.write('b,a,id,day\n1.5,NA,1,2020-02-29\n,?,2,\nNaN,"",3,NA\n2," say ""hi"",\nthen go ",4,2021-01-01\n')
        f.write('tall,x,5,2021-02-30\n1,y,6.5,2021-01-01\n1,z\n1,z,7,2021-01-01,more\n"NaN",nan,8,\n')
    df = read_csv(spark, path, "id INT, a STRING, b DOUBLE, day DATE")
    good = sorted(tuple(r)[:4] for r in df.where("quarantine_reason IS NULL").collect())
    assert good == [
        (1, None, 1.5, dt.date(2020, 2, 29)), (2, "?", None, None), (3, None, None, None),
        (4, ' say "hi",\nthen go ', 2.0, dt.date(2021, 1, 1)), (8, "nan", None, None),
    ]
    bad = df.where("quarantine_reason IS NOT NULL").select("quarantine_reason", "quarantine_text", "quarantine_row.*")
    assert sorted(tuple(r) for r in bad.collect() if r.quarantine_reason != "fields") == [
        ("b", "tall", "tall", "x", "5", "2021-02-30"), ("id", "6.5", "1", "y", "6.5", "2021-01-01")]
    assert sorted(r.quarantine_text for r in bad.collect() if r.quarantine_reason == "fields") == ["1,z", "1,z,7,2021-01-01,more"]
    with pytest.raises(ValueError):
        read_csv(spark, path, "other INT")


def test_expand_array_numbers_columns(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0])], "id INT, v ARRAY<DOUBLE>")
    out = expand_array(df, "v", size=2, keep=("id",)).orderBy("id").collect()
    assert out[0]["0"] == 1.0 and out[0]["1"] == 2.0 and out[1]["1"] is None


def test_drop_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    assert drop_columns(df, ["b"]).columns == ["a"]
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])


def test_not_equal_keeps_missing_and_recode_is_simultaneous(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,), (5,)], "c INT")
    kept = recode(df.where(not_equal("c", 0)), "c", {1: 1, 2: 0})
    assert sorted(kept.collect(), key=lambda r: (r.c is None, r.c)) == sorted(
        [(1,), (0,), (None,), (5,)], key=lambda r: (r[0] is None, r[0])
    )


def test_profile_and_missing_rows_count_nan(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 1.0)], "id INT, `x y` DOUBLE")
    rows = {r.column_name: r for r in profile(df).collect()}
    assert rows["x y"].missing == 2 and rows["x y"].non_null == 1 and rows["id"].data_type == "int"
    assert missing_rows(df, "x y").count() == 2


def test_levels_sort_numerically_and_null_gives_zeros(spark):
    df = spark.createDataFrame([("b", 10.0), (None, 2.0), ("a", 17.5)], "c STRING, n DOUBLE")
    enc = Dummies.fit(df, ["c", "n"])
    assert enc.names() == ["c_a", "c_b", "n_2.0", "n_10.0", "n_17.5"]
    null_row = enc.transform(df).where(F.col("`n_2.0`") == 1).first()
    assert null_row["c_a"] == 0 and null_row["c_b"] == 0
    assert dummies_auto(df).columns == ["n", "c_a", "c_b"]


def test_levels_that_differ_only_in_case_have_their_own_columns(spark):
    df = spark.createDataFrame([(1, "Home"), (2, "home"), (3, "HOME"), (4, None)], "c_home INT, c STRING")
    out = dummies_auto(df)
    assert out.columns == ["c_home", "c_HOME_2", "c_Home_3", "c_home_4"]
    assert [tuple(r) for r in out.orderBy("c_home").collect()] == [
        (1, 0, 1, 0), (2, 0, 0, 1), (3, 1, 0, 0), (4, 0, 0, 0)
    ]


def test_folds_and_exact_split_on_eleven_keys(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "k INT")
    sizes = sorted(kfold_contiguous(df, "k").groupBy("fold").count().collect())
    assert [r["count"] for r in sizes] == [3, 2, 2, 2, 2]
    assert holdout_exact(df, "k", 0.3).where("is_test").count() == math.ceil(0.3 * 11)


def test_exact_cuts_are_found_without_a_sort(spark):
    # Made-up keys on both sides of zero, some far apart and many close together.
    keys = sorted({i * i * (-1) ** i for i in range(9000)} | set(range(10**15, 10**15 + 6000)))
    df = spark.createDataFrame([(k,) for k in keys], "k LONG")
    folded = kfold_contiguous(df, "k", 4)
    n, got = len(keys), {r.k: r.fold for r in folded.collect()}
    ends = [0, *[sum(n // 4 + (f < n % 4) for f in range(g + 1)) for g in range(4)]]
    assert [got[k] for k in keys] == [f for f in range(4) for _ in range(ends[f], ends[f + 1])]
    split = holdout_exact(df, "k", 0.3, seed=2)
    by_hash = df.select("k", unit_hash(2, "k").alias("u")).collect()
    first = {r.k for r in sorted(by_hash, key=lambda r: (r.u, r.k))[: math.ceil(0.3 * n)]}
    assert {r.k for r in split.where("is_test").collect()} == first
    for frame in (folded, split):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan and "Exchange" not in plan


def test_splits_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(7,), (3,)], "k LONG")
    assert {r.k: r.fold for r in kfold_contiguous(df, "k", 5).collect()} == {3: 0, 7: 1}
    assert kfold_contiguous(df.where("k > 9"), "k", 5).collect() == []
    assert holdout_exact(df.where("k > 9"), "k").collect() == []


def test_codes_of_many_values(spark):
    df = spark.range(20_000).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"))
    df = df.unionByName(df.limit(50)).unionByName(spark.createDataFrame([(None,)], "v STRING"))
    got = label_encode(df, F.col("v"), "code").collect()
    code = {v: i for i, v in enumerate(sorted(f"v{i}" for i in range(20_000)))} | {None: None}
    assert len(got) == 20_051 and all(r.code == code[r.v] for r in got)


def test_sparse_positions_keep_large_numbers_apart(spark):
    rows = [(1, 2**60, "b"), (2, 2**60 + 1, None), (3, None, "a"), (4, 2**60, "a")]
    df = spark.createDataFrame(rows, "id INT, n LONG, t STRING")
    got = {r.id: (r.active, r.width) for r in one_hot_positions(df, "id", ["n", "t"]).collect()}
    assert got == {1: ([0, 4], 6), 2: ([1, 5], 6), 3: ([2, 3], 6), 4: ([0, 3], 6)}
