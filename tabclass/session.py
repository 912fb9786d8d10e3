"""Session settings and the shared working folder.

Jobs that write tables (ingest, merge, streaming sinks) or cut lineage need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``; this module reads it from the session and never
invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder named by the session.

    Raises if the session names none: writing to a machine-local folder would
    lose data when an executor goes away.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tabclass/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpointing uses the shared folder."""
    return shared_dir(spark)
