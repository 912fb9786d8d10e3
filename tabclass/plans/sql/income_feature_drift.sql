WITH valid AS (
    SELECT DISTINCT record_id, loaded_at, date_trunc('month', loaded_at)::DATE AS month, age, education_num,
           capital_gain, capital_loss, hours_per_week,
           trim(workclass, E' \t\n\r\f\x0b') AS workclass, trim(education, E' \t\n\r\f\x0b') AS education,
           trim(marital_status, E' \t\n\r\f\x0b') AS marital_status, trim(occupation, E' \t\n\r\f\x0b') AS occupation,
           trim(relationship, E' \t\n\r\f\x0b') AS relationship, trim(sex, E' \t\n\r\f\x0b') AS sex,
           trim(native_country, E' \t\n\r\f\x0b') AS native_country
    FROM income_records
    WHERE age IS NOT NULL AND hours_per_week IS NOT NULL
      AND regexp_replace(trim(income, E' \t\n\r\f\x0b'), '\.$', '') IN ('>50K', '<=50K')
), long AS (
    SELECT month, unnest(['age', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS feature,
           NULL AS level, unnest([age, education_num, capital_gain, capital_loss, hours_per_week]) AS value FROM valid
    UNION ALL
    SELECT month, unnest(['workclass', 'education', 'marital_status', 'occupation', 'relationship', 'sex', 'native_country']),
           unnest([workclass, education, marital_status, occupation, relationship, sex, native_country]), NULL FROM valid
), months AS (
    SELECT month, feature, count(*) AS n_rows FROM long GROUP BY ALL
), counts AS (
    SELECT month, feature, level, value, count(*) AS n FROM long GROUP BY ALL
), grid AS (
    SELECT m.month, v.feature, v.level, v.value, m.n_rows, coalesce(c.n, 0) / m.n_rows AS share,
           coalesce(b.n, 0) / f.n_rows AS first_share
    FROM (SELECT DISTINCT feature, level, value FROM counts) v
    JOIN months m USING (feature)
    JOIN months f ON f.feature = v.feature AND f.month = (SELECT min(month) FROM months)
    LEFT JOIN counts c ON c.month = m.month AND c.feature = v.feature
        AND c.level IS NOT DISTINCT FROM v.level AND c.value IS NOT DISTINCT FROM v.value
    LEFT JOIN counts b ON b.month = f.month AND b.feature = v.feature
        AND b.level IS NOT DISTINCT FROM v.level AND b.value IS NOT DISTINCT FROM v.value
), steps AS (
    SELECT month, feature, n_rows, level, abs(share - first_share) AS moved,
           abs(sum(share - first_share) OVER (PARTITION BY month, feature ORDER BY value)) AS gap
    FROM grid
)
SELECT month, feature, any_value(n_rows) AS n_rows,
       CASE WHEN count(level) > 0 THEN sum(moved) / 2 ELSE max(gap) END AS drift
FROM steps GROUP BY month, feature
