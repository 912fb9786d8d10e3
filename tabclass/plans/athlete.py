"""Jobs over the athlete roster: null audit, cleaning, encoding, a sex classifier.

Some athletes are listed twice (identical rows); ``sex`` is mostly 'male' or
'female' but sometimes differs in case or carries blanks, so it is trimmed and
lower-cased; names only lose leading and trailing blanks.  The classifier needs
height and weight, so athletes missing either are left out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import trim_blanks
from tabclass.operators import metrics as M
from tabclass.operators import quality as Q
from tabclass.operators.encoding import label_encode, one_hot_positions
from tabclass.operators.linear import coefficient_set, fit_logistic
from tabclass.operators.ordered import BUCKET
from tabclass.operators.split import holdout_split
from tabclass.operators.table import distinct_in_order, missing_counts
from tabclass.sources import SCHEMAS, read_csv, read_table
from tabclass.session import run_dir

KEY = "athlete_id"
COLUMNS = [f.split()[0] for f in SCHEMAS["athlete_roster"].split(", ")]
SEXES = ("female", "male")  # codes 0 and 1, in sorted order
FEATURES = ["height", "weight", "gold", "silver", "bronze"]
ONE_HOT = ["nationality", "height", "weight", "sport", "gold", "silver", "bronze"]
TEST_SIZE = 0.3


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athlete_roster")


def normalised_sex(col: str = "sex") -> Column:
    return F.lower(trim_blanks(col))


def athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per athlete: repeated rows are identical copies, so ``distinct`` is exact."""
    return roster(spark, data_dir).distinct()


def complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("height").isNotNull() & F.col("weight").isNotNull())


def sex_code() -> Column:
    s = normalised_sex()
    return F.when(s == SEXES[0], 0).when(s == SEXES[1], 1).cast("int")


def classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes with height and weight and a known sex, with ``sex_code``."""
    return complete(athletes(spark, data_dir)).withColumn("sex_code", sex_code()).where(
        F.col("sex_code").isNotNull()
    )


def ingest_athlete_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One row per athlete, sex normalised, names trimmed; unknown sex values quarantined."""
    df = athletes(spark, data_dir)
    cols = [
        normalised_sex().alias("sex") if c == "sex" else trim_blanks(c).alias(c) if c == "name" else F.col(c)
        for c in COLUMNS
    ]
    tagged = df.select(*cols, F.col("sex").alias("sex_raw"))
    tagged = Q.tag_rows(tagged, [("sex", F.col("sex").isin(*SEXES))])
    tagged = tagged.withColumn("sex_raw", F.when(F.col(Q.REASON).isNotNull(), F.col("sex_raw")))
    out, schema = Q.write_checked(spark, tagged, "ingest_athlete_roster", out_dir)
    return Q.read_valid(spark, out, schema, COLUMNS)


def load_roster_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load the roster from CSV files: typed rows, repeated ones as often as delivered.

    Rows with a field that doesn't fit its column go to a quarantine beside them, with the column's
    name, the field's text and the whole row.
    """
    rows = read_csv(spark, path, SCHEMAS["athlete_roster"])
    out, schema = Q.write_checked(spark, rows, "load_roster_csv", out_dir)
    return Q.read_valid(spark, out, schema, COLUMNS)


def athlete_sex_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the sorted distinct normalised sex values, one row per athlete."""
    df = athletes(spark, data_dir).select(KEY, "sex")
    return label_encode(df, normalised_sex(), "sex_code").select(KEY, "sex_code")


def athlete_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, and rows missing height, weight or sport, over all stored rows."""
    return missing_counts(roster(spark, data_dir), ["height", "weight", "sport"])


def athlete_height_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct heights (NULL included) in order of first appearance by athlete id."""
    return distinct_in_order(roster(spark, data_dir), "height", KEY)


def athlete_missing_height_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose height is missing, repeats kept."""
    return roster(spark, data_dir).where(F.col("height").isNull())


def athlete_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with both height and weight, repeats kept."""
    return complete(roster(spark, data_dir))


def athlete_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot positions of seven columns for each complete athlete."""
    return one_hot_positions(complete(athletes(spark, data_dir)), KEY, ONE_HOT)


def athlete_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of 'male' under the stored ``athlete_v1`` scorer."""
    model = coefficient_set(spark, read_table(spark, data_dir, "coefficient_sets"), "athlete_v1")
    return classifier_rows(spark, data_dir).select(KEY, "sex_code", model.score().alias("score"))


def athlete_sex_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Logistic model of sex from body measures and medals; test ROC area.

    Side outputs, written under ``out_dir``: the null audit of the roster
    (``audit``) and the test ROC curve (``roc_curve``).
    """
    out = out_dir or run_dir(spark, "athlete_sex_classifier")
    athlete_missing_counts(spark, data_dir).write.mode("overwrite").parquet(f"{out}/audit")
    rows = holdout_split(classifier_rows(spark, data_dir), KEY, TEST_SIZE, seed=0).persist()
    try:
        model = fit_logistic(rows.where(~F.col("is_test")), FEATURES, "sex_code", C=1.0)
        test = rows.where(F.col("is_test")).select(
            F.col("sex_code").alias("label"), model.score().alias("score")
        )
        counts = M.score_counts(test)
        M.roc_curve(test, counts=counts).drop(BUCKET).write.mode("overwrite").parquet(
            f"{out}/roc_curve"
        )
        auc = M.auc_from_counts(counts)
        n_rows = rows.agg(F.count(F.lit(1)).alias("n_rows"))
        result = M.one_row(n_rows, auc).select(
            "n_rows",
            (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
            "n_pos",
            "n_neg",
            "roc_auc",
        )
        return M.materialize(result)
    finally:
        rows.unpersist()
