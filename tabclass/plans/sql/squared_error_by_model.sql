-- Sum and mean of (y - score)^2 per model.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
)
SELECT model_name, count(*)::BIGINT AS n_rows,
       sum(power((CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) - score, 2)) AS sum_squared_error,
       sum(power((CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) - score, 2)) / count(*) AS mean_squared_error
FROM ev GROUP BY model_name
