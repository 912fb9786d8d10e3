-- The five survey rows with the smallest respondent_id.
SELECT * REPLACE (submitted_at AT TIME ZONE 'UTC' AS submitted_at) FROM marriage_survey ORDER BY respondent_id LIMIT 5
