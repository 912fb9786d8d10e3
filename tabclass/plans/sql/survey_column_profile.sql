-- Position, name, type and present/missing counts of each survey column.
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE respondent_id IS NULL) AS m1, count(*) FILTER (WHERE submitted_at IS NULL) AS m2,
  count(*) FILTER (WHERE rate_marriage IS NULL OR rate_marriage::VARCHAR LIKE '%nan') AS m3,
  count(*) FILTER (WHERE age IS NULL OR age::VARCHAR LIKE '%nan') AS m4,
  count(*) FILTER (WHERE yrs_married IS NULL OR yrs_married::VARCHAR LIKE '%nan') AS m5,
  count(*) FILTER (WHERE children IS NULL OR children::VARCHAR LIKE '%nan') AS m6,
  count(*) FILTER (WHERE religious IS NULL OR religious::VARCHAR LIKE '%nan') AS m7,
  count(*) FILTER (WHERE educ IS NULL OR educ::VARCHAR LIKE '%nan') AS m8,
  count(*) FILTER (WHERE occupation IS NULL OR occupation::VARCHAR LIKE '%nan') AS m9,
  count(*) FILTER (WHERE occupation_husb IS NULL OR occupation_husb::VARCHAR LIKE '%nan') AS m10,
  count(*) FILTER (WHERE affair IS NULL) AS m11
  FROM marriage_survey)
SELECT position::INTEGER AS position, column_name, data_type, (n - missing)::BIGINT AS non_null, missing::BIGINT AS missing
FROM t, (VALUES (1, 'respondent_id', 'bigint'), (2, 'submitted_at', 'timestamp'), (3, 'rate_marriage', 'double'),
                (4, 'age', 'double'), (5, 'yrs_married', 'double'), (6, 'children', 'double'),
                (7, 'religious', 'double'), (8, 'educ', 'double'), (9, 'occupation', 'double'),
                (10, 'occupation_husb', 'double'), (11, 'affair', 'int')) AS c(position, column_name, data_type),
LATERAL (SELECT CASE position WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4 WHEN 5 THEN m5
                WHEN 6 THEN m6 WHEN 7 THEN m7 WHEN 8 THEN m8 WHEN 9 THEN m9 WHEN 10 THEN m10 ELSE m11 END AS missing)
