-- Exact ROC points per model from (+inf, 0, 0) down; interior points whose step
-- (pos, neg) equals the next point's step are dropped.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, score
), r AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS next_neg,
         sum(pos) OVER (PARTITION BY model_name) AS p_tot,
         sum(neg) OVER (PARTITION BY model_name) AS n_tot
  FROM c
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, score AS threshold, cum_neg::DOUBLE / n_tot AS fpr, cum_pos::DOUBLE / p_tot AS tpr
FROM r
WHERE p_tot > 0 AND n_tot > 0 AND (next_pos IS NULL OR pos <> next_pos OR neg <> next_neg)
UNION ALL
SELECT model_name, 'Infinity'::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
FROM c GROUP BY model_name HAVING sum(pos) > 0 AND sum(neg) > 0
