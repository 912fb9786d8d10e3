-- Newest valid version of every census record.
WITH c AS (
SELECT record_id,
       age,
       trim(workclass, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS workclass,
       fnlwgt,
       trim(education, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS education,
       education_num,
       trim(marital_status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS marital_status,
       trim(occupation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS occupation,
       trim(relationship, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS relationship,
       trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS sex,
       capital_gain,
       capital_loss,
       hours_per_week,
       trim(native_country, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS native_country,
       CASE regexp_replace(trim(income, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '\.$', '') WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS income,
       loaded_at
FROM (SELECT DISTINCT * FROM income_records)
), v AS (
  SELECT * FROM c WHERE income IS NOT NULL AND age IS NOT NULL AND hours_per_week IS NOT NULL
), cur AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
)
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM cur
