-- Complete athletes with a known sex, scored with the stored athlete_v1 coefficients.
WITH a AS (
  SELECT DISTINCT athlete_id, lower(trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS s, height, weight, gold, silver, bronze FROM athlete_roster
  WHERE height IS NOT NULL AND weight IS NOT NULL
)
SELECT athlete_id, CASE s WHEN 'female' THEN 0 ELSE 1 END AS sex_code,
       1.0 / (1.0 + exp(-((SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'intercept') + height * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'height') + weight * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'weight') + gold * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'gold') + silver * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'silver') + bronze * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'athlete_v1' AND term = 'bronze')))) AS score
FROM a WHERE s IN ('female', 'male')
