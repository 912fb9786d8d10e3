"""Income, athlete, flower, digit, table and stream jobs against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabclass.plans import athlete as A
from tabclass.plans import digits as D
from tabclass.plans import flower as FL
from tabclass.plans import income as I
from tabclass.plans import income_monitoring as IM
from tabclass.plans import tables
from tabclass.plans import scores as S
from tabclass.streaming import scores as SS
from tabclass.streaming import survey as SV

CASES = [
    (I.ingest_income_records, "valid_income_versions", ["record_id", "loaded_at"]),
    (I.upsert_income_records, "current_income_records", ["record_id"]),
    (I.income_label_encode, "income_target_codes", ["record_id", "loaded_at"]),
    (I.income_level_counts, "income_text_levels", ["column_name", "level"]),
    (I.income_standardize, "income_training_zscores", ["record_id"]),
    (IM.income_feature_drift, "income_feature_drift", ["month", "feature"]),
    (IM.income_correction_log, "income_corrections", ["record_id", "loaded_at", "column_name"]),
    (S.score_calibration_by_model, "score_calibration", ["model_name", "band"]),
    (A.ingest_athlete_roster, "clean_athletes", ["athlete_id"]),
    (A.athlete_sex_encode, "athlete_sex_codes", ["athlete_id"]),
    (A.athlete_missing_counts, "athlete_missing_audit", ["n_rows"]),
    (A.athlete_height_values, "athlete_first_heights", ["ord"]),
    (A.athlete_missing_height_rows, "athletes_without_height", ["athlete_id", "name", "sport"]),
    (A.athlete_complete_rows, "athletes_with_measures", ["athlete_id", "name", "sport"]),
    (A.athlete_linear_scores, "athlete_fixed_scores", ["athlete_id"]),
    (FL.flower_two_class, "flowers_two_class", ["flower_id"]),
    (FL.flower_linear_scores, "flower_fixed_scores", ["flower_id"]),
    (FL.flower_scoring_accuracy, "flower_fixed_accuracy", ["n_rows"]),
    (D.ingest_digit_images, "valid_digit_images", ["image_id"]),
    (D.digit_target_indicators, "digit_indicator_columns", ["image_id"]),
    (D.digit_pixel_columns, "digit_pixel_columns", ["image_id"]),
    (D.digit_target_tail, "digit_last_targets", ["image_id"]),
    (D.kfold_assignment, "digit_contiguous_folds", ["image_id"]),
    (D.kfold_shuffled, "digit_hashed_folds", ["image_id"]),
    (tables.table_row_counts, "table_row_counts", ["table_name"]),
    (SS.ingest_model_scores_stream, "distinct_scoring_events", ["score_id"]),
    (SS.stream_confusion_by_model_hour, "confusion_by_model_hour", ["model_name", "window_start"]),
    (SV.stream_score_survey_responses, "survey_stream_scores", ["respondent_id"]),
]


def test_stream_scores_whatever_the_target_holds(spark, sf0001, scratch_dir):
    """A target of 2 is made up for the test; the eight answers are what a score needs."""
    survey = spark.read.parquet(f"{sf0001}/marriage_survey.parquet")
    survey.withColumn("affair", F.lit(2)).write.parquet(f"{scratch_dir}/marriage_survey.parquet")
    spark.read.parquet(f"{sf0001}/coefficient_sets.parquet").write.parquet(f"{scratch_dir}/coefficient_sets.parquet")
    scored = SV.stream_score_survey_responses(spark, scratch_dir).count()
    assert scored == SV.stream_score_survey_responses(spark, sf0001).count() > 0
