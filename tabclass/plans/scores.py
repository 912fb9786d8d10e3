"""Jobs over the model-score log: one scoring event per ``score_id``.

The log repeats some deliveries (identical rows sharing a ``score_id``), so every
job first keeps one row per ``score_id``; copies are identical, so filters may run
before that step and shrink the shuffle.  Jobs that evaluate models leave out
rows whose score is NULL or NaN or whose label is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions import utc_date
from tabclass.operators import metrics as M
from tabclass.operators.ordered import BUCKET
from tabclass.sources import read_table

CHAMPION = "champion"


def scoring_events(
    spark: SparkSession, data_dir: str, columns: Sequence[str], evaluable_only: bool = True
) -> DataFrame:
    """One row per distinct score_id with ``columns`` (score_id always included).

    Rows sharing a score_id are identical copies, so a hash ``distinct`` over the
    needed columns is exact; unlike keeping the first row per key it needs no
    sort and combines repeats before the shuffle.
    """
    cols = ["score_id", *[c for c in columns if c != "score_id"]]
    raw = read_table(spark, data_dir, "model_scores")
    if evaluable_only:
        raw = M.evaluable(raw)
    return raw.select(*cols).distinct()


def _events(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return scoring_events(spark, data_dir, ["model_name", "label", "score", *extra])


def score_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model when score > 0.5 predicts the positive class."""
    return M.accuracy(_events(spark, data_dir), ["model_name"], inclusive=False).select(
        "model_name", "n_rows", "n_correct", "accuracy"
    )


def score_confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates per model at score >= 0.5."""
    return M.confusion(_events(spark, data_dir), ["model_name"], inclusive=True)


def score_pr_curve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve per model, plus each model's end point."""
    return M.pr_curve(_events(spark, data_dir), ["model_name"]).drop("_ap_part")


def score_average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model (step sum, no interpolation)."""
    return M.average_precision(_events(spark, data_dir), ["model_name"])


def score_roc_curve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve per model, redundant collinear points removed."""
    return M.roc_curve(_events(spark, data_dir), ["model_name"]).drop(BUCKET)


def score_roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model, ties across classes counting one half."""
    return M.roc_auc(_events(spark, data_dir), ["model_name"])


def score_roc_trapezoid_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's exact ROC curve (cross-check of the AUC)."""
    curve = M.roc_curve(_events(spark, data_dir), ["model_name"])
    return M.curve_area(curve, ["model_name"])


def score_threshold_sweep_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR per model at thresholds 0.01 .. 0.99."""
    return M.threshold_sweep(_events(spark, data_dir), ["model_name"])


def score_squared_error_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of squared score errors per model."""
    return M.squared_error(_events(spark, data_dir), ["model_name"])


def score_curve_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area against the 99-threshold grid area, per model with both classes."""
    events = _events(spark, data_dir)
    auc = M.roc_auc(events, ["model_name"]).where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    grid = M.grid_area(M.threshold_sweep(events, ["model_name"]), ["model_name"])
    return auc.join(grid, "model_name").select(
        "model_name",
        F.col("roc_auc").alias("exact_area"),
        "grid_area",
        (F.col("roc_auc") - F.col("grid_area")).alias("gap"),
    )


def score_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: stored rows, repeated deliveries, and why events are unusable."""
    raw = read_table(spark, data_dir, "model_scores").select(
        "score_id", "model_name", "label", "score"
    )
    stored = raw.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_rows"))
    events = raw.distinct()
    lab, sc = F.col("label"), F.col("score")
    nan = sc.isNotNull() & F.isnan(sc)
    usable_score = sc.isNotNull() & ~F.isnan(sc)
    out_of_range = usable_score & ((sc < 0) | (sc > 1))
    per_model = events.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(lab.isNull()).alias("n_null_label"),
        F.count_if(lab.isNotNull() & ~lab.isin(0, 1)).alias("n_bad_label"),
        F.count_if(sc.isNull()).alias("n_null_score"),
        F.count_if(nan).alias("n_nan_score"),
        F.count_if(out_of_range).alias("n_out_of_range"),
        F.count_if(lab.isin(0, 1) & usable_score & (sc >= 0) & (sc <= 1)).alias("n_valid"),
    )
    joined = stored.join(per_model, stored.model_name.eqNullSafe(per_model.model_name)).drop(
        per_model.model_name
    )
    return joined.select(
        "model_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_events")).alias("n_repeated"),
        "n_events",
        "n_null_label",
        "n_bad_label",
        "n_null_score",
        "n_nan_score",
        "n_out_of_range",
        "n_valid",
    )


def score_metrics_by_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy (score > 0.5) and exact ROC area per model and run seed."""
    events = _events(spark, data_dir, "run_seed")
    by = ["model_name", "run_seed"]
    acc = M.accuracy(events, by, inclusive=False)
    auc = M.roc_auc(events, by)
    return acc.join(auc, by).select("model_name", "run_seed", "n_rows", "accuracy", "roc_auc")


def score_seed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of per-seed accuracy, and each model's rank."""
    per_seed = score_metrics_by_seed(spark, data_dir)
    summary = per_seed.groupBy("model_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_seeds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
    )
    # One row per model: a single-partition rank over a table of model count rows.
    # Rounded, as the order of the seeds moves the last digits of equal means.
    w = Window.orderBy(F.round("mean_accuracy", 12).desc())
    return summary.withColumn("rank", F.rank().over(w).cast("int"))


def score_daily_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model and UTC day of scoring."""
    events = _events(spark, data_dir, "scored_at").withColumn("day", utc_date("scored_at"))
    return M.roc_auc(events, ["model_name", "day"])


def score_auc_approx_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from scores binned to 0.001; error at most half the near-tie pair share."""
    return M.auc_binned(_events(spark, data_dir), ["model_name"], width=0.001)


def score_late_arrivals_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day of scoring: events, events over a day late, longest delay."""
    events = scoring_events(
        spark, data_dir, ["model_name", "scored_at", "received_at"], evaluable_only=False
    )
    # Whole seconds, rounded down, from the exact microsecond difference.
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("scored_at")) / F.lit(1_000_000)
    ).cast("long")
    return (
        events.withColumn("day", utc_date("scored_at"))
        .withColumn("delay", delay)
        .groupBy("model_name", "day")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("delay") > 86400).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def score_label_balance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, negatives and positive share per model and run seed."""
    return M.class_balance(_events(spark, data_dir, "run_seed"), ["model_name", "run_seed"])


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict (> 0.5) and inclusive (>= 0.5) 0/1 predictions for every scored event."""
    raw = read_table(spark, data_dir, "model_scores")
    events = (
        raw.where(F.col("score").isNotNull() & ~F.isnan("score"))
        .select("score_id", "model_name", "label", "score")
        .distinct()
    )
    return events.select(
        "score_id",
        "model_name",
        "label",
        M.predict_at("score", 0.5, inclusive=False).alias("pred_strict"),
        M.predict_at("score", 0.5, inclusive=True).alias("pred_inclusive"),
    )


def score_model_comparison_common_cases(
    spark: SparkSession, data_dir: str, champion: str = CHAMPION
) -> DataFrame:
    """Accuracy of the champion model and of each other model on the cases both scored.

    Events are first reduced to one row per (model, case) with event and correct
    counts; the champion's cases then join every other model's on
    ``case_id``, a key spread over many values.  Accuracy is over scoring events
    (score > 0.5 against the class) of the shared cases.
    """
    events = _events(spark, data_dir, "case_id")
    correct = (M.predict_at("score", 0.5) == 1) == M.is_positive("label")
    per_case = events.groupBy("model_name", "case_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("ok")
    )
    champ = per_case.where(F.col("model_name") == champion).select(
        "case_id", F.col("n").alias("champion_n"), F.col("ok").alias("champion_ok")
    )
    others = per_case.where(F.col("model_name") != champion)
    both = others.join(champ, "case_id")
    agg = both.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_common_cases"),
        F.sum("champion_n").alias("champion_events"),
        F.sum("n").alias("model_events"),
        (F.sum("champion_ok") / F.sum("champion_n")).alias("champion_accuracy"),
        (F.sum("ok") / F.sum("n")).alias("model_accuracy"),
    )
    return agg.select(
        F.lit(champion).alias("champion"),
        "model_name",
        "n_common_cases",
        "champion_events",
        "model_events",
        "champion_accuracy",
        "model_accuracy",
        (F.col("model_accuracy") - F.col("champion_accuracy")).alias("accuracy_gap"),
    )


def score_calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against the share of positives, per model and tenth of the score range.

    Scores outside 0..1 are no probabilities and are left out; a score on a border belongs to the band
    above it, and 1 to the last.
    """
    events = _events(spark, data_dir).where(F.col("score").between(0, 1))
    band = sum((F.when(F.col("score") >= k / 10, 1).otherwise(0) for k in range(1, 10)), F.lit(0))
    return events.groupBy("model_name", band.cast("int").alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg(M.is_positive("label").cast("double")).alias("pos_share"),
    )
