"""Jobs over the census income records: cleaning, merging loads, encoding, models.

Raw records carry a leading blank on about a third of their text values, the
target may end in a period, and some records are loaded again later with
corrections.  Cleaning trims text (case and inner text kept, '?' is a level of
its own), maps the target to 1 ('>50K') or 0 ('<=50K'), and marks a version
invalid when the target is missing or unknown or age or hours_per_week is
missing.  The current state of a record is its newest valid version.

Models use the five numeric features and one 0/1 indicator per (text column,
level seen in training rows), standardised with training moments unless said
otherwise; test rows are those with u(0, record_id) < 0.2.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tabclass.functions import strip_trailing_dot, trim_blanks, utc_date
from tabclass.operators import metrics as M
from tabclass.operators import quality as Q
from tabclass.operators.discriminant import fit_discriminant
from tabclass.operators.encoding import Dummies, Standardizer, dummies_auto, label_encode, level_counts
from tabclass.operators.kernel_svm import fit_rbf_svm
from tabclass.operators.linear import LinearModel, fit_logistic
from tabclass.operators.split import holdout_split
from tabclass.sources import SCHEMAS, read_table
from tabclass.session import run_dir

KEY = "record_id"
LABEL = "income"
COLUMNS = [f.split()[0] for f in SCHEMAS["income_records"].split(", ")]
TEXT = [
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "sex",
    "native_country",
]
NUMERIC = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TEST_SIZE = 0.2
# Target values after trimming and dropping one trailing '.', and their codes.
TARGET_CODES = {">50K": 1, "<=50K": 0}


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income_records")


def income_code(raw: Column) -> Column:
    norm = strip_trailing_dot(raw)
    expr = F.lit(None).cast("int")
    for text, code in TARGET_CODES.items():
        expr = F.when(norm == F.lit(text), F.lit(code)).otherwise(expr)
    return expr


def cleaned(df: DataFrame, keep_raw_target: bool = False) -> DataFrame:
    """Trimmed text, integer target (NULL when unknown), and the quarantine reason.

    With ``keep_raw_target`` the target as delivered is kept in ``income_raw`` on
    quarantined rows, for inspection.
    """
    cols = []
    for c in COLUMNS:
        if c == LABEL:
            cols.append(income_code(F.col(c)).alias(c))
        elif c in TEXT:
            cols.append(trim_blanks(c).alias(c))
        else:
            cols.append(F.col(c))
    rules = [
        ("income", income_code(F.col(LABEL)).isNotNull()),
        ("age", F.col("age").isNotNull()),
        ("hours_per_week", F.col("hours_per_week").isNotNull()),
    ]
    reason = Q.first_failure(rules)
    extra = [F.when(reason.isNotNull(), F.col(LABEL)).alias("income_raw")] if keep_raw_target else []
    return df.select(*cols, *extra, reason.alias(Q.REASON))


def distinct_versions(df: DataFrame) -> DataFrame:
    """One row per (record_id, loaded_at): rows sharing both are identical copies,
    so a hash ``distinct`` is exact and needs no sort."""
    return df.distinct()


def valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(distinct_versions(records(spark, data_dir))).where(
        F.col(Q.REASON).isNull()
    ).select(*COLUMNS)


def ingest_income_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Typed, cleaned versions with a 0/1 target; unusable versions go to quarantine.

    Every distinct (record_id, loaded_at) version lands in exactly one of the two.
    """
    tagged = cleaned(distinct_versions(records(spark, data_dir)), keep_raw_target=True)
    out, schema = Q.write_checked(spark, tagged, "ingest_income_records", out_dir)
    return Q.read_valid(spark, out, schema, COLUMNS)


# ------------------------------------------------------------ current state


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per record_id, the version with the greatest loaded_at.

    A hash aggregate with map-side combining (``max_by``), so a record with many
    versions never gathers in one place before it is reduced.
    """
    row = F.struct(*[F.col(c) for c in COLUMNS])
    return (
        versions.groupBy(KEY)
        .agg(F.max_by(row, F.col("loaded_at")).alias("_r"))
        .select("_r.*")
    )


def merge_load(current: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge one load of raw records into a current-state table.

    Invalid versions in the load are ignored.  Merging is a union followed by
    :func:`newest_versions`, so merging loads one at a time in ``loaded_at`` order
    equals merging them all at once, and merging a load twice changes nothing.
    """
    fresh = cleaned(distinct_versions(load)).where(F.col(Q.REASON).isNull()).select(*COLUMNS)
    both = fresh if current is None else current.select(*COLUMNS).unionByName(fresh)
    return newest_versions(both)


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every record with a valid version (lazy)."""
    return newest_versions(valid_versions(spark, data_dir))


def load_days(df: DataFrame) -> DataFrame:
    """The UTC day of each row's load, the unit in which loads arrive."""
    return df.withColumn("load_day", utc_date("loaded_at"))


def upsert_income_records(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge the records into a current-state table kept under ``table_dir``.

    The table is versioned (``version=0``, ``version=1``, ...): each merge reads
    the newest version, merges the input, and writes the next version, so a
    failed merge never damages what readers see.  A load with nothing newer than
    the table (such as a load merged before) writes nothing.
    """
    table_dir = table_dir or run_dir(spark, "income_current")
    latest = latest_version(spark, table_dir)
    current = None if latest is None else read_version(spark, table_dir, latest)
    load = records(spark, data_dir)
    if current is not None and not _has_newer_versions(current, load):
        return current.select(*COLUMNS)
    merged = merge_load(current, load)
    nxt = 0 if latest is None else latest + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={nxt}")
    return read_version(spark, table_dir, nxt)


def _has_newer_versions(current: DataFrame, load: DataFrame) -> bool:
    """Whether the load holds a valid version newer than the table's (or a new record).

    A load merged before finds nothing, so re-running it writes no new version.
    """
    fresh = cleaned(distinct_versions(load)).where(F.col(Q.REASON).isNull()).select(KEY, "loaded_at")
    known = current.select(KEY, F.col("loaded_at").alias("_current_at"))
    newer = fresh.join(known, KEY, "left").where(
        F.col("_current_at").isNull() | (F.col("loaded_at") > F.col("_current_at"))
    )
    return newer.limit(1).count() > 0


CURRENT_SCHEMA = SCHEMAS["income_records"].replace("income STRING", "income INT")


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Highest ``version=`` folder under ``table_dir`` (None when there is none yet).

    Answered from the partition listing, without reading data files.
    """
    try:
        versions = spark.read.schema(CURRENT_SCHEMA + ", version INT").parquet(table_dir)
        row = versions.agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row[0] is None else int(row[0])


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{table_dir}/version={version}")


def income_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the sorted distinct normalised targets, per stored version."""
    versions = distinct_versions(records(spark, data_dir)).where(F.col(LABEL).isNotNull())
    norm = strip_trailing_dot(LABEL)
    coded = label_encode(versions.select(KEY, "loaded_at", LABEL), norm, "income_code")
    return coded.select(KEY, "loaded_at", "income_code")


def income_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per trimmed level of every text feature, over all stored rows."""
    df = records(spark, data_dir).select(*[trim_blanks(c).alias(c) for c in TEXT])
    return level_counts(df, TEXT)


def income_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records with every text column turned into 0/1 level indicators."""
    return dummies_auto(current_records(spark, data_dir))


# ------------------------------------------------------------ features and models


@dataclass
class FeatureSet:
    """Training and test rows with named numeric feature columns."""

    frame: DataFrame  # record_id, income, is_test, features...
    names: list[str]
    labels: list[str]  # what each feature is called in results


def feature_set(spark: SparkSession, data_dir: str, standardize: bool = True) -> FeatureSet:
    """Numeric features and training-level indicators, standardised on training rows.

    The current records are written once to the shared checkpoint folder, so the
    vocabulary, the moments and every later fit read that table instead of
    recomputing the merge of all versions.  Indicator columns are numbered, because levels
    may differ only in case, which column names can't; ``labels`` spell the levels out.
    """
    current = M.materialize(holdout_split(current_records(spark, data_dir), KEY, TEST_SIZE, seed=0))
    train = current.where(~F.col("is_test"))
    dummies = Dummies.fit(train, TEXT)
    labels = dummies.labels()
    levels = [f"level_{i}" for i in range(len(labels))]
    wide = current.select(
        KEY, LABEL, "is_test", *[F.col(c).cast("double").alias(c) for c in NUMERIC], *dummies.indicators(levels)
    )
    names = NUMERIC + levels
    if standardize:
        scaler = dummies.scaler(train, NUMERIC, levels)
        wide = scaler.transform(wide, keep=[KEY, LABEL, "is_test"])
    return FeatureSet(wide, names, NUMERIC + labels)


def income_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised numeric features (training mean and population deviation)."""
    current = holdout_split(current_records(spark, data_dir), KEY, TEST_SIZE, seed=0)
    scaler = Standardizer.fit(current.where(~F.col("is_test")), NUMERIC)
    return current.select(KEY, "is_test", *[scaler.column(c, f"{c}_z") for c in NUMERIC])


def _scaled_logistic(fs: FeatureSet) -> LinearModel:
    return fit_logistic(fs.frame.where(~F.col("is_test")), fs.names, LABEL, C=1.0, penalty="l2")


def income_scaled_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of scaler + L2 logistic (C = 1) fitted as one unit on training rows."""
    fs = feature_set(spark, data_dir)
    return replace(_scaled_logistic(fs), terms=fs.labels).coefficients(spark)


def income_discriminant_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class discriminant coefficients of LDA on the standardised features."""
    fs = feature_set(spark, data_dir)
    lda = fit_discriminant(fs.frame.where(~F.col("is_test")), fs.names, LABEL)
    return replace(lda, terms=fs.labels).coefficient_rows(spark)


def income_predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """LDA's predicted income class for every test record."""
    fs = feature_set(spark, data_dir)
    lda = fit_discriminant(fs.frame.where(~F.col("is_test")), fs.names, LABEL)
    return fs.frame.where(F.col("is_test")).select(
        KEY, F.col(LABEL).alias("label"), lda.predict().alias("predicted")
    )


def income_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radial-kernel SVM (random Fourier features) predictions for test records."""
    fs = feature_set(spark, data_dir)
    svm = fit_rbf_svm(fs.frame.where(~F.col("is_test")), fs.names, LABEL, C=1.0)
    test = fs.frame.where(F.col("is_test")).withColumnRenamed(LABEL, "label")
    return svm.predict(test, keep=[KEY, "label"])


def income_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of discriminant, scaled logistic and kernel SVM on the same rows.

    Each fit caches its own compact blocks, so the wide table of features is made for it, not kept.
    """
    fs = feature_set(spark, data_dir)
    train = fs.frame.where(~F.col("is_test"))
    test = fs.frame.where(F.col("is_test"))
    lda = fit_discriminant(train, fs.names, LABEL)
    logit = fit_logistic(train, fs.names, LABEL, C=1.0, penalty="l2")
    svm = fit_rbf_svm(train, fs.names, LABEL, C=1.0)
    label = F.col(LABEL).alias("label")
    preds = [
        test.select(F.lit("discriminant").alias("model"), label, lda.predict().alias("predicted")),
        test.select(
            F.lit("logistic").alias("model"),
            label,
            F.when(logit.score() > 0.5, 1).otherwise(0).alias("predicted"),
        ),
        svm.predict(test.withColumnRenamed(LABEL, "label"), keep=["label"]).select(
            F.lit("rbf_svm").alias("model"), "label", "predicted"
        ),
    ]
    both = preds[0].unionByName(preds[1]).unionByName(preds[2])
    return M.materialize(M.accuracy_of_labels(both, ["model"]).select("model", "n_test", "accuracy"))


def income_holdout_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does a logistic model predict high income on held-out records?

    Raw numeric features and training-level indicators (not standardised), an L2
    logistic model with C = 1 fitted on training rows, and one row of test
    metrics: confusion counts at score >= 0.5, accuracy, precision, ROC area.
    """
    fs = feature_set(spark, data_dir, standardize=False)
    frame = fs.frame.persist()
    try:
        model = fit_logistic(frame.where(~F.col("is_test")), fs.names, LABEL, C=1.0)
        scored = frame.where(F.col("is_test")).select(
            F.col(LABEL).alias("label"), model.score().alias("score")
        )
        conf = M.confusion(scored, inclusive=True)
        auc = M.roc_auc(scored).select("roc_auc")
        out = M.one_row(conf, auc).select(
            (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
            "tp", "fp", "fn", "tn", "accuracy", "precision", "roc_auc",
        )
        return M.materialize(out)
    finally:
        frame.unpersist()
