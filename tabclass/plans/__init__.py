"""The workload's jobs, one module per data set.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` and returns its result lazily (jobs that fit models
or write tables do that work before returning).  Where a job's result can be
stated in plain SQL, the statement sits in ``sql/`` under the name of what it
computes; the tests run it on DuckDB as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
