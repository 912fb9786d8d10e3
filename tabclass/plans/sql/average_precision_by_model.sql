-- Uninterpolated average precision per model.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM ev GROUP BY model_name, score
), r AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg
  FROM c
  WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name,
       CASE WHEN sum(pos) > 0
            THEN sum(pos * cum_pos::DOUBLE / (cum_pos + cum_neg)) / sum(pos) END AS average_precision
FROM r GROUP BY model_name
