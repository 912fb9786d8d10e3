"""Jobs over all workload tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators.table import row_counts
from tabclass.sources import TABLES, read_table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of each workload table, repeated rows included."""
    return row_counts({name: read_table(spark, data_dir, name) for name in TABLES})
