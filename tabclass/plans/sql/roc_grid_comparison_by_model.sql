-- Exact ROC area against the trapezoid area of the 99-threshold grid curve, per model.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, score
), r AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
  FROM c
), auc AS (
  SELECT model_name, sum(neg::DOUBLE * (2 * cum_pos - pos)) / (2.0 * sum(pos)::DOUBLE * sum(neg)::DOUBLE) AS exact_area
  FROM r GROUP BY model_name HAVING sum(pos) > 0 AND sum(neg) > 0
), m AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1) AS p_tot,
         count(*) FILTER (WHERE label <> 1) AS n_tot
  FROM ev GROUP BY model_name
), g AS (
  SELECT m.model_name, k,
         (SELECT count(*) FROM ev WHERE ev.model_name = m.model_name AND ev.label = 1
                                    AND ev.score >= k / 100.0)::DOUBLE / m.p_tot AS tpr,
         (SELECT count(*) FROM ev WHERE ev.model_name = m.model_name AND ev.label <> 1
                                    AND ev.score >= k / 100.0)::DOUBLE / m.n_tot AS fpr
  FROM m, range(0, 101) t(k) WHERE m.p_tot > 0 AND m.n_tot > 0
), pts AS (
  -- k = 100 stands for (0, 0) and k = 0 for (1, 1)
  SELECT model_name, k,
         CASE WHEN k = 100 THEN 0.0 WHEN k = 0 THEN 1.0 ELSE fpr END AS x,
         CASE WHEN k = 100 THEN 0.0 WHEN k = 0 THEN 1.0 ELSE tpr END AS y
  FROM g
), seg AS (
  SELECT model_name,
         (x - lag(x) OVER (PARTITION BY model_name ORDER BY k DESC))
         * (y + lag(y) OVER (PARTITION BY model_name ORDER BY k DESC)) / 2.0 AS piece
  FROM pts
), grid AS (
  SELECT model_name, sum(piece) AS grid_area FROM seg GROUP BY model_name
)
SELECT a.model_name, a.exact_area, g.grid_area, a.exact_area - g.grid_area AS gap
FROM auc a JOIN grid g USING (model_name)
