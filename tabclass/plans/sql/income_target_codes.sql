-- Integer codes of the sorted distinct normalised income targets, per stored version.
WITH d AS (SELECT DISTINCT record_id, loaded_at, income FROM income_records WHERE income IS NOT NULL),
n AS (SELECT record_id, loaded_at, regexp_replace(trim(income, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '\.$', '') AS v FROM d),
codes AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS income_code FROM (SELECT DISTINCT v FROM n))
SELECT record_id, loaded_at AT TIME ZONE 'UTC' AS loaded_at, income_code FROM n JOIN codes USING (v)
