-- Stored rows of each workload table.
SELECT 'income_records' AS table_name, count(*)::BIGINT AS n_rows FROM income_records
UNION ALL SELECT 'marriage_survey' AS table_name, count(*)::BIGINT AS n_rows FROM marriage_survey
UNION ALL SELECT 'athlete_roster' AS table_name, count(*)::BIGINT AS n_rows FROM athlete_roster
UNION ALL SELECT 'flower_measures' AS table_name, count(*)::BIGINT AS n_rows FROM flower_measures
UNION ALL SELECT 'digit_images' AS table_name, count(*)::BIGINT AS n_rows FROM digit_images
UNION ALL SELECT 'model_scores' AS table_name, count(*)::BIGINT AS n_rows FROM model_scores
UNION ALL SELECT 'coefficient_sets' AS table_name, count(*)::BIGINT AS n_rows FROM coefficient_sets
