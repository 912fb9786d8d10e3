-- TPR and FPR per model at k / 100 for k = 1..99, each threshold counted on its own.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), m AS (
  SELECT model_name, count(*) FILTER (WHERE label = 1) AS p_tot,
         count(*) FILTER (WHERE label <> 1) AS n_tot
  FROM ev GROUP BY model_name
), g AS (
  SELECT m.*, k FROM m, range(1, 100) t(k)
)
SELECT g.model_name, g.k::INTEGER AS k, g.k / 100.0 AS threshold,
       (SELECT count(*) FROM ev WHERE ev.model_name = g.model_name AND ev.label = 1
                                  AND ev.score >= g.k / 100.0)::DOUBLE / nullif(g.p_tot, 0) AS tpr,
       (SELECT count(*) FROM ev WHERE ev.model_name = g.model_name AND ev.label <> 1
                                  AND ev.score >= g.k / 100.0)::DOUBLE / nullif(g.n_tot, 0) AS fpr
FROM g
