-- Rows per trimmed level of each census text column, over all stored rows.
SELECT column_name, level, count(*)::BIGINT AS n_rows FROM (
  SELECT 'workclass' AS column_name, trim(workclass, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'education' AS column_name, trim(education, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'marital_status' AS column_name, trim(marital_status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'occupation' AS column_name, trim(occupation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'relationship' AS column_name, trim(relationship, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'sex' AS column_name, trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
  UNION ALL SELECT 'native_country' AS column_name, trim(native_country, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS level FROM income_records
) GROUP BY column_name, level
