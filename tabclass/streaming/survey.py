"""Streaming scoring of questionnaire responses with a stored linear scorer.

Each usable response is scored as it arrives and appended to a score table;
late responses are scored like any other.  The scorer's coefficients are read
once when the stream starts and compiled into a column expression, so scoring
is a stateless projection; the file sink and checkpoint make every response
land exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.operators.linear import LinearModel, coefficient_set
from tabclass.plans.survey import KEY, answered_responses
from tabclass.session import run_dir
from tabclass.sources import read_table, stream_path, stream_table

SCORE_SCHEMA = "respondent_id BIGINT, submitted_at TIMESTAMP, score DOUBLE"


def score_responses(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Score everything available under ``source`` and append it to ``table_dir``."""
    responses = stream_table(spark, source, "marriage_survey", max_files_per_trigger)
    scored = answered_responses(responses).select(KEY, "submitted_at", model.score().alias("score"))
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_score_survey_responses(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Score arriving responses with the stored ``survey_v1`` scorer."""
    base = base_dir or run_dir(spark, "survey_scores_stream")
    model = coefficient_set(spark, read_table(spark, data_dir, "coefficient_sets"), "survey_v1")
    score_responses(
        spark, stream_path(data_dir, "marriage_survey"), model, f"{base}/scores", f"{base}/_checkpoints"
    )
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{base}/scores")
