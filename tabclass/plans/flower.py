"""Jobs over the flower measurements: a two-class problem, fixed scorer, descent, fit.

Class 0 is easy to separate; the two overlapping species 1 and 2 form the
binary problem, with class 1 staying 1 and class 2 recoded to 0.  Models use the
four measurements; test rows are those with u(0, flower_id) < 0.3.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import metrics as M
from tabclass.operators.descent import batch_descent
from tabclass.operators.linear import LinearModel, coefficient_set, fit_logistic
from tabclass.operators.split import holdout_split
from tabclass.operators.table import not_equal, recode
from tabclass.sources import read_table

KEY = "flower_id"
LABEL = "class"
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TEST_SIZE = 0.3
RATE = 0.2
STEPS = 1000


def flower_two_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop class 0 (a NULL class stays), recode 2 to 0; other values unchanged."""
    df = read_table(spark, data_dir, "flower_measures")
    kept = df.where(not_equal(LABEL, 0)).select(KEY, *MEASURES, LABEL)
    return recode(kept, LABEL, {1: 1, 2: 0})


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class flowers with all four measurements present."""
    df = flower_two_class(spark, data_dir)
    return df.where(reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in MEASURES]))


def _fixed(spark: SparkSession, data_dir: str) -> LinearModel:
    return coefficient_set(spark, read_table(spark, data_dir, "coefficient_sets"), "flower_v1")


def flower_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class 1 under the stored ``flower_v1`` scorer (bound by name)."""
    return measured(spark, data_dir).select(KEY, LABEL, _fixed(spark, data_dir).score().alias("score"))


def flower_scoring_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the stored scorer when score > 0.5 predicts class 1."""
    scored = flower_linear_scores(spark, data_dir).withColumnRenamed(LABEL, "label")
    return M.accuracy(scored, inclusive=False).select("n_rows", "n_correct", "accuracy")


def _coefficients(spark: SparkSession, w: list[float]) -> DataFrame:
    return LinearModel(MEASURES, w[0], w[1:]).coefficients(spark)


def flower_batch_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 full-batch descent steps on squared error at rate 0.2."""
    w, _ = batch_descent(measured(spark, data_dir), MEASURES, LABEL, RATE, STEPS)
    return _coefficients(spark, w)


def flower_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the stored scorer, full-batch descent and a logistic fit."""
    rows = holdout_split(measured(spark, data_dir), KEY, TEST_SIZE, seed=0).persist()
    try:
        train = rows.where(~F.col("is_test"))
        w, _ = batch_descent(train, MEASURES, LABEL, RATE, STEPS)
        models = {
            "fixed_v1": _fixed(spark, data_dir),
            "descent": LinearModel(MEASURES, w[0], w[1:]),
            "logistic": fit_logistic(train, MEASURES, LABEL, C=1.0),
        }
        test = rows.where(F.col("is_test"))
        scored = reduce(
            DataFrame.unionByName,
            [
                test.select(F.lit(name).alias("method"), F.col(LABEL).alias("label"), m.score().alias("score"))
                for name, m in models.items()
            ],
        )
        acc = M.accuracy(scored, ["method"], inclusive=False)
        return M.materialize(acc.select("method", F.col("n_rows").alias("n_test"), "accuracy"))
    finally:
        rows.unpersist()
