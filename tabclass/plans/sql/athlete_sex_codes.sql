-- Codes of the sorted distinct normalised sex values, one row per athlete.
WITH a AS (SELECT DISTINCT athlete_id, lower(trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS v FROM athlete_roster),
codes AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS sex_code FROM (SELECT DISTINCT v FROM a))
SELECT athlete_id, sex_code FROM a JOIN codes USING (v)
