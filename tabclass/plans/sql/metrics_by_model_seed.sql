-- Accuracy at score > 0.5 and exact ROC area per model and run seed.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, run_seed, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, run_seed, score,
         count(*) AS n,
         count(*) FILTER (WHERE (score > 0.5) = (label = 1)) AS ok,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, run_seed, score
), r AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name, run_seed ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
  FROM c
)
SELECT model_name, run_seed, sum(n)::BIGINT AS n_rows, sum(ok)::DOUBLE / sum(n) AS accuracy,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg::DOUBLE * (2 * cum_pos - pos)) / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE)
       END AS roc_auc
FROM r GROUP BY model_name, run_seed
