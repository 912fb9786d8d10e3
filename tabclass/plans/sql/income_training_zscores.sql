-- Numeric census features standardised with training mean and population deviation.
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
), s AS (
  SELECT *, ('0x' || substr(md5('0:' || record_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 < 0.2 AS is_test FROM cur
), m AS (
  SELECT avg(age) AS m_age, CASE WHEN coalesce(stddev_pop(age), 0) = 0 THEN 1.0 ELSE stddev_pop(age) END AS s_age, avg(education_num) AS m_education_num, CASE WHEN coalesce(stddev_pop(education_num), 0) = 0 THEN 1.0 ELSE stddev_pop(education_num) END AS s_education_num, avg(capital_gain) AS m_capital_gain, CASE WHEN coalesce(stddev_pop(capital_gain), 0) = 0 THEN 1.0 ELSE stddev_pop(capital_gain) END AS s_capital_gain, avg(capital_loss) AS m_capital_loss, CASE WHEN coalesce(stddev_pop(capital_loss), 0) = 0 THEN 1.0 ELSE stddev_pop(capital_loss) END AS s_capital_loss, avg(hours_per_week) AS m_hours_per_week, CASE WHEN coalesce(stddev_pop(hours_per_week), 0) = 0 THEN 1.0 ELSE stddev_pop(hours_per_week) END AS s_hours_per_week FROM s WHERE NOT is_test
)
SELECT record_id, is_test,
       (age - m_age) / s_age AS age_z,
       (education_num - m_education_num) / s_education_num AS education_num_z,
       (capital_gain - m_capital_gain) / s_capital_gain AS capital_gain_z,
       (capital_loss - m_capital_loss) / s_capital_loss AS capital_loss_z,
       (hours_per_week - m_hours_per_week) / s_hours_per_week AS hours_per_week_z
FROM s, m
