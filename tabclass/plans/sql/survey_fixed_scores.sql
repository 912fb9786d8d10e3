-- Usable responses scored with the stored survey_v1 coefficients, bound by term name.
WITH v AS (
SELECT * FROM marriage_survey
WHERE rate_marriage IS NOT NULL AND rate_marriage::VARCHAR NOT LIKE '%nan' AND rate_marriage BETWEEN 1 AND 5
  AND age IS NOT NULL AND age::VARCHAR NOT LIKE '%nan'
  AND yrs_married IS NOT NULL AND yrs_married::VARCHAR NOT LIKE '%nan'
  AND children IS NOT NULL AND children::VARCHAR NOT LIKE '%nan'
  AND religious IS NOT NULL AND religious::VARCHAR NOT LIKE '%nan' AND religious BETWEEN 1 AND 4
  AND educ IS NOT NULL AND educ::VARCHAR NOT LIKE '%nan'
  AND occupation IS NOT NULL AND occupation::VARCHAR NOT LIKE '%nan' AND occupation BETWEEN 1 AND 6
  AND occupation_husb IS NOT NULL AND occupation_husb::VARCHAR NOT LIKE '%nan' AND occupation_husb BETWEEN 1 AND 6
  AND affair IN (0, 1)
), c AS (SELECT term, coefficient FROM coefficient_sets WHERE set_name = 'survey_v1')
SELECT respondent_id, affair,
       1.0 / (1.0 + exp(-((SELECT sum(coefficient) FROM c WHERE term = 'intercept')
         + rate_marriage * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'rate_marriage')
         + age * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'age')
         + yrs_married * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'yrs_married')
         + children * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'children')
         + religious * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'religious')
         + educ * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'educ')
         + occupation * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'occupation')
         + occupation_husb * (SELECT coalesce(sum(coefficient), 0) FROM c WHERE term = 'occupation_husb')))) AS score
FROM v
