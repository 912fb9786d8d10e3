"""Jobs that watch the census income model: retraining, drift, errors, corrections, learning curve.

All models are the scaled logistic model of ``plans.income``: numeric features and an indicator for each
level seen in training, standardised on training rows, L2 with C = 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import unit_hash, utc_date
from tabclass.operators import metrics as M
from tabclass.operators.drift import feature_drift
from tabclass.operators.ordered import ordered_scan
from tabclass.operators.scaled_logistic import ScaledLogistic
from tabclass.operators.split import holdout_split
from tabclass.plans.income import (
    COLUMNS,
    KEY,
    LABEL,
    NUMERIC,
    TEST_SIZE,
    TEXT,
    current_records,
    newest_versions,
    valid_versions,
)
from tabclass.session import run_dir


def load_month() -> Column:
    """First day of the UTC month in which a version was loaded."""
    return F.trunc(utc_date("loaded_at"), "month")


def fit(train: DataFrame) -> ScaledLogistic:
    return ScaledLogistic.fit(train, NUMERIC, TEXT, LABEL)


def has_both_classes(train: DataFrame) -> bool:
    row = train.agg(F.min(LABEL).alias("low"), F.max(LABEL).alias("high")).first()
    return row["low"] != row["high"]


def income_monthly_retraining(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per month: a model of what was known before it, tried on the records first loaded in it.

    A month's training rows are each record's newest version from before that month, so later loads
    never change an earlier month.  Under ``out_dir``, ``models/month=...`` holds each month's model with
    its levels and scaling, and ``scores`` one score per new record, made by the saved model.  Months
    whose past lacks a class have no model and no row.
    """
    out = out_dir or run_dir(spark, "income_monthly_retraining")
    versions = M.materialize(valid_versions(spark, data_dir).withColumn("month", load_month()))
    row = F.struct(*COLUMNS, "month")
    new = M.materialize(versions.groupBy(KEY).agg(F.min_by(row, "loaded_at").alias("first")).select("first.*"))
    months = sorted(row["month"] for row in new.select("month").distinct().collect())
    sizes = []
    for month in months:
        known = M.materialize(newest_versions(versions.where(F.col("month") < F.lit(month))))
        if not has_both_classes(known):
            continue
        path = f"{out}/models/month={month}"
        fit(known).save(spark, path)
        scored = new.where(F.col("month") == F.lit(month)).select(
            "month", KEY, F.col(LABEL).alias("label"), ScaledLogistic.load(spark, path).score().alias("score")
        )
        scored.write.mode("append").parquet(f"{out}/scores")
        sizes.append((month, known.count()))
    sizes = spark.createDataFrame(sizes, "month DATE, n_train BIGINT")
    if not sizes.head(1):
        return sizes.selectExpr("month", "n_train", "0L AS n_test", "0D AS accuracy", "0D AS roc_auc")
    scores = spark.read.parquet(f"{out}/scores")
    accuracy = M.accuracy(scores, ["month"], inclusive=False).select(
        "month", F.col("n_rows").alias("n_test"), "accuracy"
    )
    return sizes.join(accuracy, "month").join(M.roc_auc(scores, ["month"]).select("month", "roc_auc"), "month")


def income_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature has moved, per month of loading, from the first month."""
    return feature_drift(valid_versions(spark, data_dir).withColumn("month", load_month()), "month", NUMERIC, TEXT)


def fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ScaledLogistic]:
    """Current records with their holdout mark, and the model of the training rows."""
    rows = M.materialize(holdout_split(current_records(spark, data_dir), KEY, TEST_SIZE, seed=0))
    return rows, fit(rows.where(~F.col("is_test")))


def income_errors_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error counts and rates for every level of every text feature."""
    rows, model = fitted(spark, data_dir)
    levels = F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("level")) for name in TEXT
    ]))
    scored = rows.where(F.col("is_test")).select(F.col(LABEL).alias("label"), model.score().alias("score"), levels)
    counts = M.confusion(scored, ["column_name", "level"], inclusive=False)
    return counts.select(
        "column_name", "level", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        (F.col("tp") + F.col("fn")).alias("n_pos"), "tp", "fp", "fn", "tn", "accuracy", "tpr", "fpr",
    )


def income_column_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC area that is left when the model can't see a column, for each column."""
    rows, model = fitted(spark, data_dir)
    tests = rows.where(F.col("is_test"))
    views = [("", model)] + [(column, model.without(column)) for column in [*NUMERIC, *TEXT]]
    scores = F.inline(F.array(*[
        F.struct(F.lit(name).alias("hidden"), view.score().alias("score")) for name, view in views
    ]))
    areas = M.materialize(M.roc_auc(tests.select(F.col(LABEL).alias("label"), scores), ["hidden"]))
    whole = areas.where("hidden = ''").select((F.col("n_pos") + F.col("n_neg")).alias("n_test"), "roc_auc")
    return M.attach(
        areas.where("hidden != ''").select(F.col("hidden").alias("column_name"), F.col("roc_auc").alias("without")), whole
    ).select("column_name", "n_test", "roc_auc", F.col("without").alias("roc_auc_without"))


def income_learning_curve(
    spark: SparkSession, data_dir: str, shares: tuple[float, ...] = (0.0625, 0.125, 0.25, 0.5, 1.0)
) -> DataFrame:
    """ROC area on fitted and on test rows, as the share of training rows that are used grows."""
    rows = M.materialize(
        holdout_split(current_records(spark, data_dir), KEY, TEST_SIZE, seed=0).withColumn("_u", unit_hash(1, KEY))
    )
    scored = []
    for share in shares:
        used = ~F.col("is_test") & (F.col("_u") < share)
        train = rows.where(used)
        score = fit(train).score() if has_both_classes(train) else F.lit(None).cast("double")
        scored.append(rows.where(F.col("is_test") | used).select(
            F.lit(share).alias("train_share"), "is_test", F.col(LABEL).alias("label"), score.alias("score")
        ))
    scored = M.materialize(reduce(DataFrame.union, scored))
    sizes = scored.groupBy("train_share").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test")
    )
    area = M.roc_auc(scored.where(F.col("score").isNotNull()), ["train_share", "is_test"])
    areas = area.groupBy("train_share").agg(
        F.max(F.when(~F.col("is_test"), F.col("roc_auc"))).alias("train_auc"),
        F.max(F.when(F.col("is_test"), F.col("roc_auc"))).alias("test_auc"),
    )
    return sizes.join(areas, "train_share", "left")


def income_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a later version of a record changed, with the one before it."""
    changing = [name for name in COLUMNS if name not in (KEY, "loaded_at")]
    versions = M.materialize(valid_versions(spark, data_dir).withColumn("_at", F.unix_micros("loaded_at")))
    pairs = ordered_scan(versions, [KEY], ["_at"], prev=["_at", *changing], descending=False)
    changes = F.inline(F.filter(
        F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"prev_{name}").cast("string").alias("old_value"),
                     F.col(name).cast("string").alias("new_value"))
            for name in changing
        ]),
        lambda change: ~change["old_value"].eqNullSafe(change["new_value"]),
    ))
    return pairs.where(F.col("prev__at").isNotNull()).select(KEY, "loaded_at", changes)
