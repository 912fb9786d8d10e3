-- Accuracy per model at score > 0.5 over distinct, evaluable scoring events.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
)
SELECT model_name,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE (score > 0.5) = (label = 1))::BIGINT AS n_correct,
       (count(*) FILTER (WHERE (score > 0.5) = (label = 1)))::DOUBLE / count(*) AS accuracy
FROM ev GROUP BY model_name
