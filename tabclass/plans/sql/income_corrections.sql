WITH valid AS (
    SELECT DISTINCT record_id, loaded_at, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
           trim(workclass, E' \t\n\r\f\x0b') AS workclass, trim(education, E' \t\n\r\f\x0b') AS education,
           trim(marital_status, E' \t\n\r\f\x0b') AS marital_status, trim(occupation, E' \t\n\r\f\x0b') AS occupation,
           trim(relationship, E' \t\n\r\f\x0b') AS relationship, trim(sex, E' \t\n\r\f\x0b') AS sex,
           trim(native_country, E' \t\n\r\f\x0b') AS native_country,
           (regexp_replace(trim(income, E' \t\n\r\f\x0b'), '\.$', '') = '>50K')::INT AS income
    FROM income_records
    WHERE age IS NOT NULL AND hours_per_week IS NOT NULL
      AND regexp_replace(trim(income, E' \t\n\r\f\x0b'), '\.$', '') IN ('>50K', '<=50K')
), long AS (
    SELECT record_id, loaded_at,
           unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week', 'workclass',
                   'education', 'marital_status', 'occupation', 'relationship', 'sex', 'native_country', 'income']) AS column_name,
           unnest([age::VARCHAR, fnlwgt::VARCHAR, education_num::VARCHAR, capital_gain::VARCHAR, capital_loss::VARCHAR,
                   hours_per_week::VARCHAR, workclass, education, marital_status, occupation, relationship, sex,
                   native_country, income::VARCHAR]) AS new_value
    FROM valid
), pairs AS (
    SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS version
    FROM long WINDOW w AS (PARTITION BY record_id, column_name ORDER BY loaded_at)
)
SELECT record_id, loaded_at, column_name, old_value, new_value
FROM pairs WHERE version > 1 AND old_value IS DISTINCT FROM new_value
