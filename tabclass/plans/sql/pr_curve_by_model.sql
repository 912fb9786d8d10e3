-- Exact precision-recall points per model plus one end point per model with positives.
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
         sum(pos) OVER (PARTITION BY model_name) AS p_tot
  FROM c
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, score AS threshold, cum_pos::BIGINT AS tp, cum_neg::BIGINT AS fp,
       cum_pos::DOUBLE / (cum_pos + cum_neg) AS precision, cum_pos::DOUBLE / p_tot AS recall
FROM r WHERE p_tot > 0
UNION ALL
SELECT model_name, NULL::DOUBLE, 0::BIGINT, 0::BIGINT, 1.0::DOUBLE, 0.0::DOUBLE
FROM r GROUP BY model_name HAVING sum(pos) > 0
