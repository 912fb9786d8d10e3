-- Exact ROC area per model and UTC day of scoring.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score, (scored_at AT TIME ZONE 'UTC')::DATE AS day
  FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, day, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, day, score
), r AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name, day ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
  FROM c
)
SELECT model_name, day, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg::DOUBLE * (2 * cum_pos - pos)) / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE)
       END AS roc_auc
FROM r GROUP BY model_name, day
