"""Writing an intermediate table to the shared folder, which also cuts its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabclass.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later stages then read one committed copy: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
