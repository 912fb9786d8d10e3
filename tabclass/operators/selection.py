"""Model selection: k-fold cross-validation and grid search for decision trees.

Every fold's tree is an independent distributed MLlib job; they run at once from
driver threads (a tree grows level by level, one small job per level, so
concurrent fits keep the executors busy), over one cached copy of the assembled
rows.  Only trees and fold accuracies come back to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.session import run_dir

FEATURES = "features"
LABEL = "label"
FOLD = "fold"


def tree(depth: int, seed: int = 0, max_bins: int = 32) -> DecisionTreeClassifier:
    """Gini classification tree of at most ``depth`` levels; leaves predict their majority class."""
    return DecisionTreeClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        impurity="gini",
        maxDepth=depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=depth > 8,
    )


def fit_tree(train: DataFrame, depth: int, seed: int = 0) -> DecisionTreeClassificationModel:
    return tree(depth, seed).fit(train)


class Nodes(NamedTuple):
    """A tree's nodes as arrays by node number; a leaf is its own child on both sides."""

    prediction: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray


def read_nodes(spark: SparkSession, model: DecisionTreeClassificationModel) -> Nodes:
    """Save the tree and read its node table, whose features must be numbers."""
    path = run_dir(spark, "tree")
    model.save(path)
    table = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "split.featureIndex", F.get("split.leftCategoriesOrThreshold", F.lit(0)),
        "leftChild", "rightChild",
    ).orderBy("id").toPandas()
    own, prediction, feature, threshold, left, right = (table.iloc[:, i].to_numpy() for i in range(6))
    leaf = left < 0
    return Nodes(
        prediction, np.where(leaf, 0, feature).astype(np.int64), np.nan_to_num(threshold.astype(float)),
        np.where(leaf, own, left), np.where(leaf, own, right),
    )


def accuracy_by_depth(nodes: Nodes, test: DataFrame, depths: Sequence[int]) -> DataFrame:
    """(max_depth, n_test, accuracy) of the tree cut off at each of ``depths``, in one pass over ``test``.

    A tree is grown level by level, each split chosen from the node's own rows.  So the levels down to a
    depth are those of the tree that is grown no deeper, and an inner node predicts as its leaf would.
    """
    last = max(depths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right, n = np.zeros(last + 1, np.int64), 0
        for batch in batches:
            label = batch["label"].to_numpy()
            pixels = batch["features"].flatten().to_numpy().reshape(len(label), -1)
            at, row = np.zeros(len(label), np.int64), np.arange(len(label))
            n += len(label)
            for depth in range(last + 1):
                right[depth] += (nodes.prediction[at] == label).sum()
                goes_left = pixels[row, nodes.feature[at]] <= nodes.threshold[at]
                at = np.where(goes_left, nodes.left[at], nodes.right[at])
        yield pa.RecordBatch.from_pydict({
            "max_depth": pa.array(depths, pa.int32()), "n": [n] * len(depths), "right": right[list(depths)],
        })

    rows = test.select(vector_to_array(FEATURES).alias("features"), F.col(LABEL).alias("label"))
    sums = rows.mapInArrow(count, "max_depth int, n long, right long").groupBy("max_depth").agg(
        F.sum("n").alias("n_test"), F.sum("right").alias("right")
    )
    return sums.select("max_depth", "n_test", F.try_divide("right", "n_test").alias("accuracy"))


def cross_validate(
    spark: SparkSession, data: DataFrame, depths: Sequence[int], folds: Sequence[int], seed: int = 0
) -> DataFrame:
    """(max_depth, fold, n_test, accuracy) for every depth and held-out fold.

    ``data`` holds ``features`` (vector), ``label`` (double) and ``fold``.  Each fold has one tree, of the
    greatest depth, which is then read at every depth.
    """
    cached = data.select(FEATURES, LABEL, FOLD).persist()
    try:
        def run(fold: int) -> list[tuple]:
            nodes = read_nodes(spark, fit_tree(cached.where(F.col(FOLD) != fold), max(depths), seed))
            found = accuracy_by_depth(nodes, cached.where(F.col(FOLD) == fold), depths).collect()
            return [(row["max_depth"], int(fold), row["n_test"], row["accuracy"]) for row in found]

        with ThreadPoolExecutor(max_workers=len(folds)) as pool:
            rows = [row for found in pool.map(run, folds) for row in found]
    finally:
        cached.unpersist()
    return spark.createDataFrame(rows, "max_depth INT, fold INT, n_test BIGINT, accuracy DOUBLE")


def grid_summary(scores: DataFrame, folds: Sequence[int]) -> DataFrame:
    """One row per candidate: split<i> accuracies, mean, population std and rank.

    Equal means share the lowest rank of their group (1, 1, 3); means are rounded
    to 12 places for that, since the order of the folds moves their last digits.
    The rank runs over the candidate table, one row per candidate.
    """
    wide = scores.groupBy("max_depth").pivot(FOLD, list(folds)).agg(F.first("accuracy"))
    wide = wide.select("max_depth", *[F.col(str(f)).alias(f"split{i}") for i, f in enumerate(folds)])
    splits = [F.col(f"split{i}") for i in range(len(folds))]
    mean = sum(splits[1:], splits[0]) / F.lit(float(len(folds)))
    wide = wide.withColumn("mean_accuracy", mean)
    var = sum([(s - F.col("mean_accuracy")) ** 2 for s in splits[1:]], (splits[0] - F.col("mean_accuracy")) ** 2)
    wide = wide.withColumn("std_accuracy", F.sqrt(var / F.lit(float(len(folds)))))
    return wide.withColumn(
        "rank", F.rank().over(Window.orderBy(F.round("mean_accuracy", 12).desc())).cast("int")
    )
