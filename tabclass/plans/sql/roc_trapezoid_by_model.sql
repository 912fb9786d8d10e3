-- Trapezoid area under each model's exact ROC curve (all distinct-score points).
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, score
), r AS (
  SELECT *,
         sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model_name) AS p_tot,
         sum(neg) OVER (PARTITION BY model_name) AS n_tot
  FROM c
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name,
       sum((cum_neg - (cum_neg - neg))::DOUBLE / n_tot
           * ((cum_pos + (cum_pos - pos))::DOUBLE / p_tot) / 2.0) AS area
FROM r WHERE p_tot > 0 AND n_tot > 0 GROUP BY model_name
