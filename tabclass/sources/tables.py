"""Declared schemas and readers.

Every table is read with a declared schema, so a job never depends on
inference and a drifted file fails loudly instead of silently changing types.
Tables live as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and types of the seven workload tables, in stored order.
SCHEMAS: dict[str, str] = {
    "income_records": (
        "record_id BIGINT, age INT, workclass STRING, fnlwgt BIGINT, education STRING, "
        "education_num INT, marital_status STRING, occupation STRING, relationship STRING, "
        "sex STRING, capital_gain BIGINT, capital_loss BIGINT, hours_per_week INT, "
        "native_country STRING, income STRING, loaded_at TIMESTAMP"
    ),
    "marriage_survey": (
        "respondent_id BIGINT, submitted_at TIMESTAMP, rate_marriage DOUBLE, age DOUBLE, "
        "yrs_married DOUBLE, children DOUBLE, religious DOUBLE, educ DOUBLE, occupation DOUBLE, "
        "occupation_husb DOUBLE, affair INT"
    ),
    "athlete_roster": (
        "athlete_id BIGINT, name STRING, nationality STRING, sex STRING, dob DATE, "
        "height DOUBLE, weight DOUBLE, sport STRING, gold INT, silver INT, bronze INT"
    ),
    "flower_measures": (
        "flower_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, "
        "petal_width DOUBLE, class INT"
    ),
    "digit_images": "image_id BIGINT, pixels ARRAY<DOUBLE>, target INT",
    "model_scores": (
        "score_id BIGINT, model_name STRING, run_seed INT, case_id BIGINT, label INT, "
        "score DOUBLE, scored_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "coefficient_sets": "set_name STRING, position INT, term STRING, coefficient DOUBLE",
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one workload table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Glob naming a table's files: one ``<name>.parquet`` file or a folder of that name.

    A stream source needs a folder or a glob; the glob lets a single file serve too.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the files of one table at ``path`` (folder or glob) as a stream, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def expand_array(
    df: DataFrame,
    array_col: str,
    names: list[str] | None = None,
    size: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Spread an array column into one column per element.

    ``names`` gives the column names; otherwise ``size`` numbered columns are made
    (``0``, ``1``, ...).  Missing elements become NULL.
    """
    if names is None:
        if size is None:
            raise ValueError("give names or size")
        names = [str(i) for i in range(size)]
    cols = [F.col(f"`{k}`") for k in keep]
    cols += [F.get(F.col(array_col), i).alias(n) for i, n in enumerate(names)]
    return df.select(*cols)
