"""Jobs over the 8x8 digit images: validation, target views, folds, trees.

An image is usable when its pixel array holds exactly 64 values, none missing
or NaN, and its target is a digit 0..9.  Trees read the pixels as 64 features
p0..p63 (the array becomes the feature vector directly).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators import quality as Q
from tabclass.operators.metrics import materialize
from tabclass.operators.selection import FEATURES, FOLD, LABEL, cross_validate, fit_tree, grid_summary
from tabclass.operators.split import holdout_split, kfold_contiguous, kfold_hashed
from tabclass.operators.table import drop_columns, tail
from tabclass.session import run_dir
from tabclass.sources import expand_array, read_table

KEY = "image_id"
N_PIXELS = 64
DIGITS = list(range(10))
TEST_SIZE = 0.3
K = 5
CV_DEPTH = 5
GRID_DEPTHS = list(range(1, 20))


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def validity_rules():
    px = F.col("pixels")
    bad_pixel = F.exists(px, lambda v: v.isNull() | F.isnan(v))
    return [
        ("pixels", px.isNotNull() & (F.size(px) == N_PIXELS) & ~bad_pixel),
        ("target", F.col("target").between(0, 9)),
    ]


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = validity_rules()
    return images(spark, data_dir).where(rules[0][1] & rules[1][1])


def ingest_digit_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Usable images; the rest go to a quarantine naming the first failing check."""
    tagged = Q.tag_rows(images(spark, data_dir), validity_rules())
    out, schema = Q.write_checked(spark, tagged, "ingest_digit_images", out_dir)
    return Q.read_valid(spark, out, schema, [KEY, "pixels", "target"])


def digit_target_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten 0/1 columns named by the digit, for images whose target is 0..9."""
    df = images(spark, data_dir).where(F.col("target").between(0, 9))
    return df.select(KEY, *[(F.col("target") == d).cast("int").alias(str(d)) for d in DIGITS])


def digit_pixel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images as a flat table: the id, the target and a column for each pixel, row by row."""
    wide = expand_array(
        valid_images(spark, data_dir), "pixels", [f"p{i}" for i in range(N_PIXELS)], keep=(KEY, "target", "pixels")
    )
    return drop_columns(wide, ["pixels"])


def digit_target_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets of the five largest image ids, numbered 1..5 in ascending id order."""
    return tail(images(spark, data_dir).select(KEY, "target"), KEY, 5)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds by image id; the first n mod 5 folds hold one more image."""
    return kfold_contiguous(valid_images(spark, data_dir).select(KEY), KEY, K)


def kfold_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """fold = floor(5 * u(0, image_id))."""
    return kfold_hashed(valid_images(spark, data_dir).select(KEY), KEY, K, seed=0)


def _assembled(df: DataFrame) -> DataFrame:
    return df.select(
        KEY,
        array_to_vector(F.col("pixels")).alias(FEATURES),
        F.col("target").cast("double").alias(LABEL),
        *[c for c in df.columns if c in ("is_test", FOLD)],
    )


def digit_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree trained on u(0, id) >= 0.3; predicted digit of each test image."""
    rows = _assembled(holdout_split(valid_images(spark, data_dir), KEY, TEST_SIZE, 0)).persist()
    try:
        model = fit_tree(rows.where(~F.col("is_test")), CV_DEPTH)
        pred = model.transform(rows.where(F.col("is_test"))).select(
            KEY,
            F.col(LABEL).cast("int").alias("target"),
            F.col("prediction").cast("int").alias("predicted"),
        )
        return materialize(pred)
    finally:
        rows.unpersist()


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images with their fold."""
    return _assembled(kfold_contiguous(valid_images(spark, data_dir), KEY, K))


def digit_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a depth-5 tree on each of the five contiguous folds."""
    scores = cross_validate(spark, _folded(spark, data_dir), [CV_DEPTH], list(range(K)))
    return scores.select("fold", "n_test", "accuracy")


def grid_search(spark: SparkSession, data_dir: str, depths=GRID_DEPTHS) -> DataFrame:
    scores = cross_validate(spark, _folded(spark, data_dir), depths, list(range(K)))
    return grid_summary(scores, list(range(K)))


def digit_tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depths 1..19 by five-fold accuracy: per-fold scores, mean, deviation, rank."""
    return grid_search(spark, data_dir)


def digit_tree_best_depth(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Best depth of the grid (smallest wins a tie), refitted on all usable images.

    The refitted tree is saved under ``model_dir`` for later scoring.
    """
    grid = grid_search(spark, data_dir).collect()
    best = min(grid, key=lambda r: (r.rank, r.max_depth))
    rows = _assembled(valid_images(spark, data_dir)).persist()
    try:
        model = fit_tree(rows, best.max_depth)
        n_refit = rows.count()
    finally:
        rows.unpersist()
    model.write().overwrite().save(model_dir or run_dir(spark, "digit_tree_best"))
    return spark.createDataFrame(
        [(int(best.max_depth), float(best.mean_accuracy), int(n_refit))],
        "best_depth INT, best_mean_accuracy DOUBLE, n_refit BIGINT",
    )

