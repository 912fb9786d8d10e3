"""Jobs over the marriage questionnaire: validation, splits, logistic models, reports.

A response is usable when its eight coded answers are present, not NaN and on
their coding scales, and the ``affair`` target is 0 or 1.  Models use the eight
answers unscaled; test rows are those with u(0, respondent_id) < 0.3.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import unit_hash
from tabclass.operators import metrics as M
from tabclass.operators import quality as Q
from tabclass.operators.encoding import Dummies, assemble
from tabclass.operators.linear import (
    FitSpec,
    LinearModel,
    coefficient_set,
    fit_logistic,
    fit_logistic_many,
    score_with_each,
)
from tabclass.operators.split import holdout_exact, holdout_split
from tabclass.operators.table import head, profile
from tabclass.sources import SCHEMAS, read_table

log = logging.getLogger(__name__)

KEY = "respondent_id"
LABEL = "affair"
ANSWERS = [
    "rate_marriage",
    "age",
    "yrs_married",
    "children",
    "religious",
    "educ",
    "occupation",
    "occupation_husb",
]
# Coding scales of the answers that have one (inclusive bounds).
SCALES = {"rate_marriage": (1, 5), "religious": (1, 4), "occupation": (1, 6), "occupation_husb": (1, 6)}
TEST_SIZE = 0.3
COLUMNS = [f.split()[0] for f in SCHEMAS["marriage_survey"].split(", ")]


def validity_rules() -> list[tuple[str, Column]]:
    """(column, condition) in column order; a row's reason is its first failing column."""
    rules = []
    for a in ANSWERS:
        ok = F.col(a).isNotNull() & ~F.isnan(a)
        if a in SCALES:
            lo, hi = SCALES[a]
            ok = ok & F.col(a).between(lo, hi)
        rules.append((a, ok))
    rules.append((LABEL, F.col(LABEL).isin(0, 1)))
    return rules


def valid_responses(df: DataFrame) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [ok for _, ok in validity_rules()]))


def answered_responses(df: DataFrame) -> DataFrame:
    """Responses with eight valid answers, whatever the target holds: enough to score them."""
    return df.where(reduce(lambda a, b: a & b, [ok for name, ok in validity_rules() if name != LABEL]))


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marriage_survey")


def valid_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_responses(survey(spark, data_dir))


def ingest_marriage_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write usable responses and quarantine the rest (reason: first failing column).

    Valid and quarantined rows are written in one pass; the usable rows are read
    back from the written table.
    """
    tagged = Q.tag_rows(survey(spark, data_dir), validity_rules())
    out, schema = Q.write_checked(spark, tagged, "ingest_marriage_survey", out_dir)
    return Q.read_valid(spark, out, schema, COLUMNS)


def survey_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The eight answers as one ordered array per usable response, with the target.

    Rows left out are counted per reason in a side table written next to the
    result (``left_out``), and that count is logged.
    """
    tagged = Q.tag_rows(survey(spark, data_dir), validity_rules())
    vectors = tagged.select(
        KEY, assemble(ANSWERS).alias("features"), F.col(LABEL).alias("label"), Q.REASON
    )
    out, schema = Q.write_checked(spark, vectors, "survey_feature_vectors", out_dir)
    left_out = Q.read_quarantine(spark, out, schema).groupBy(Q.REASON).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    left_out.write.mode("overwrite").parquet(f"{out}_left_out")
    by_reason = {r[0]: r[1] for r in spark.read.parquet(f"{out}_left_out").collect()}
    log.info("survey feature vectors: %d rows left out %s", sum(by_reason.values()), by_reason)
    return Q.read_valid(spark, out, schema, [KEY, "features", "label"])


def survey_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five responses with the smallest respondent_id, unchanged."""
    return head(survey(spark, data_dir), KEY, 5)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present/missing counts of every survey column."""
    return profile(survey(spark, data_dir))


def holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_test = u(0, respondent_id) < 0.3 for every usable response."""
    return holdout_split(valid_survey(spark, data_dir).select(KEY), KEY, TEST_SIZE, seed=0)


def holdout_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(0.3 n) test rows: the first by (u(0, id), id)."""
    return holdout_exact(valid_survey(spark, data_dir).select(KEY), KEY, TEST_SIZE, seed=0)


def survey_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable response with the stored ``survey_v1`` scorer."""
    model = coefficient_set(spark, read_table(spark, data_dir, "coefficient_sets"), "survey_v1")
    return valid_survey(spark, data_dir).select(KEY, LABEL, model.score().alias("score"))


def survey_age_children_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for each level of age and children (numeric level order), usable rows."""
    valid = valid_survey(spark, data_dir)
    return Dummies.fit(valid, ["age", "children"]).transform(valid, keep=[KEY])


# ------------------------------------------------------------------ models


def _split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return holdout_split(valid_survey(spark, data_dir), KEY, TEST_SIZE, seed)


def _fit_default(train: DataFrame, features: list[str] = ANSWERS) -> LinearModel:
    return fit_logistic(train, features, LABEL, C=1.0, penalty="l2")


def default_model(spark: SparkSession, data_dir: str) -> LinearModel:
    split = _split(spark, data_dir)
    return _fit_default(split.where(~F.col("is_test")))


def survey_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weights of the default logistic model (L2, C = 1, free intercept)."""
    return default_model(spark, data_dir).coefficients(spark)


def survey_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic model, C = 0.01, the intercept penalised like a weight."""
    train = _split(spark, data_dir).where(~F.col("is_test"))
    model = fit_logistic(train, ANSWERS, LABEL, C=0.01, penalty="l1", penalize_intercept=True, key=KEY)
    return model.coefficients(spark)


def survey_logistic_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic models with penalised intercept for C = 0.01 and C = 1 (shared passes)."""
    train = _split(spark, data_dir).where(~F.col("is_test"))
    cs = (0.01, 1.0)
    models = fit_logistic_many(train, [FitSpec(ANSWERS, c, "l2", True) for c in cs], LABEL)
    parts = [m.coefficients(spark).select(F.lit(c).alias("c"), "*") for c, m in zip(cs, models)]
    return reduce(DataFrame.unionByName, parts)


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the default model: respondent_id, label, score."""
    split = _split(spark, data_dir)
    model = _fit_default(split.where(~F.col("is_test")))
    return split.where(F.col("is_test")).select(
        KEY, F.col(LABEL).alias("label"), model.score().alias("score")
    )


def survey_predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of affair = 1 for every test response under the default model."""
    return scored_test_rows(spark, data_dir)


def survey_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics at 0.5, average precision and ROC area on the test rows."""
    scored = scored_test_rows(spark, data_dir)
    conf = M.confusion(scored)
    npos = scored.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1).alias("n_pos")
    )
    counts = M.score_counts(scored)
    ap = M.average_precision(scored, counts=counts)
    auc = M.auc_from_counts(counts).select("roc_auc")
    return M.one_row(npos, conf, ap, auc).select(
        "n_test", "n_pos", "tp", "fp", "fn", "tn", "accuracy", "precision", "tpr", "fpr",
        "average_precision", "roc_auc",
    )


def survey_pr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve of the test scores, with average precision on each row."""
    scored = scored_test_rows(spark, data_dir)
    counts = M.score_counts(scored)
    curve = M.pr_curve(scored, counts=counts).drop("_ap_part")
    ap = M.average_precision(scored, counts=counts)
    return M.attach(curve, ap)


def survey_threshold_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """TPR and FPR at k/100 for the test scores, with exact and grid ROC areas."""
    scored = scored_test_rows(spark, data_dir)
    sweep = M.threshold_sweep(scored)
    areas = M.one_row(
        M.roc_auc(scored).select(F.col("roc_auc").alias("exact_area")), M.grid_area(sweep)
    )
    return M.attach(sweep, areas).select("k", "threshold", "tpr", "fpr", "exact_area", "grid_area")


def survey_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the default model with all answers against age and children only."""
    split = _split(spark, data_dir).withColumn("_train", ~F.col("is_test"))
    sets = (("all", ANSWERS), ("age_children", ["age", "children"]))
    models = fit_logistic_many(split, [FitSpec(feats, rows="_train") for _, feats in sets], LABEL)
    test = split.where(F.col("is_test"))
    tags = [{"feature_set": name} for name, _ in sets]
    scored = score_with_each(test, zip(tags, models), LABEL)
    counts = M.score_counts(scored, ["feature_set"])
    auc = M.auc_from_counts(counts, ["feature_set"])
    area = M.curve_area(M.roc_curve(scored, ["feature_set"], counts=counts), ["feature_set"])
    return auc.join(area, "feature_set").select(
        "feature_set",
        (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
        "roc_auc",
        F.col("area").alias("trapezoid_area"),
    )


REGULARISATION = (("l1_c0.01", "l1", 0.01), ("l2_c0.01", "l2", 0.01), ("l2_c1", "l2", 1.0))


def _regularised_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature_set, setting, label, score) of the test rows under the six models.

    The models are fitted together, sharing every pass over the training rows.
    """
    valid = valid_survey(spark, data_dir)
    dummies = Dummies.fit(valid, ["age", "children"])
    split = holdout_split(valid, KEY, TEST_SIZE, 0)
    wide = split.select(
        KEY, LABEL, "is_test", (~F.col("is_test")).alias("_train"), *[F.col(a) for a in ANSWERS],
        *dummies.indicators(),
    )
    jobs = [
        (fs, feats, setting, pen, c)
        for fs, feats in (("raw", ANSWERS), ("dummies", dummies.names()))
        for setting, pen, c in REGULARISATION
    ]
    specs = [FitSpec(feats, c, pen, True, rows="_train") for _, feats, _, pen, c in jobs]
    models = fit_logistic_many(wide, specs, LABEL)
    tags = [{"feature_set": fs, "setting": setting} for fs, _, setting, _, _ in jobs]
    return score_with_each(wide.where(F.col("is_test")), zip(tags, models), LABEL)


def survey_regularization_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of L1/L2 models (penalised intercept) on raw answers and on age/children levels."""
    auc = M.roc_auc(_regularised_scores(spark, data_dir), ["feature_set", "setting"])
    return auc.select(
        "feature_set", "setting", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "roc_auc"
    )


def survey_regularization_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves behind ``survey_regularization_comparison``, redundant points removed."""
    curves = M.roc_curve(_regularised_scores(spark, data_dir), ["feature_set", "setting"])
    return curves.select("feature_set", "setting", "threshold", "fpr", "tpr")


def survey_repeated_holdout(spark: SparkSession, data_dir: str, seeds=range(10)) -> DataFrame:
    """Test accuracy (score > 0.5) of the default model refitted for each split seed.

    The ten models train on different rows of one table and are fitted together,
    sharing every pass over it.
    """
    seeds = list(seeds)
    valid = valid_survey(spark, data_dir).select(KEY, LABEL, *ANSWERS)
    tagged = valid.select(
        "*",
        *[(unit_hash(s, KEY) < TEST_SIZE).alias(f"_t{s}") for s in seeds],
        *[(unit_hash(s, KEY) >= TEST_SIZE).alias(f"_r{s}") for s in seeds],
    )
    models = fit_logistic_many(tagged, [FitSpec(ANSWERS, rows=f"_r{s}") for s in seeds], LABEL)
    tags = [{"seed": s} for s in seeds]
    scored = score_with_each(tagged, zip(tags, models), LABEL, rows=[F.col(f"_t{s}") for s in seeds])
    acc = M.accuracy(scored, ["seed"], inclusive=False)
    return acc.select(F.col("seed").cast("int"), F.col("n_rows").alias("n_test"), "accuracy")
