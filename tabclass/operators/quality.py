"""Row validation with a quarantine, and writing a job's outputs.

Rules are checked in order; a row's quarantine reason names the first rule it
breaks.  Valid and quarantined rows are written in one pass, as two partitions
of one table (``status=valid`` / ``status=quarantine``), so the input is read
once however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabclass.session import run_dir

STATUS = "status"
REASON = "quarantine_reason"


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is not true (NULL counts as failing)."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        expr = F.when(F.coalesce(ok, F.lit(False)), expr).otherwise(F.lit(name))
    return expr


def tag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``quarantine_reason`` (NULL for valid rows)."""
    return df.withColumn(REASON, first_failure(rules))


def write_checked(
    spark: SparkSession, tagged: DataFrame, job: str, out_dir: str | None = None
) -> tuple[str, StructType]:
    """Write valid and quarantined rows in one job; return the folder and its schema."""
    out = out_dir or run_dir(spark, job)
    status = F.when(F.col(REASON).isNull(), "valid").otherwise("quarantine")
    table = tagged.withColumn(STATUS, status)
    table.write.mode("overwrite").partitionBy(STATUS).parquet(out)
    return out, table.schema


def read_valid(
    spark: SparkSession, out: str, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Valid rows of a table written by :func:`write_checked`, in ``columns`` order."""
    table = spark.read.schema(schema).parquet(out)
    return table.where(F.col(STATUS) == "valid").select(*columns)


def read_quarantine(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    table = spark.read.schema(schema).parquet(out)
    return table.where(F.col(STATUS) == "quarantine").drop(STATUS)
