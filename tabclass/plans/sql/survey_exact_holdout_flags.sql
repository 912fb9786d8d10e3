-- Exactly ceil(0.3 n) test rows, the first by (u(0, id), id).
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
)
SELECT respondent_id,
       row_number() OVER (ORDER BY ('0x' || substr(md5('0:' || respondent_id::VARCHAR), 1, 13))::BIGINT, respondent_id)
         <= ceil(0.3 * count(*) OVER ()) AS is_test
FROM v
