-- Confusion counts and rates per model at score >= 0.5.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), c AS (
  SELECT model_name,
         count(*) FILTER (WHERE score >= 0.5 AND label = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND label <> 1)::BIGINT AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label = 1)::BIGINT AS fn,
         count(*) FILTER (WHERE score < 0.5 AND label <> 1)::BIGINT AS tn
  FROM ev GROUP BY model_name
)
SELECT model_name, tp, fp, fn, tn,
       (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp::DOUBLE / nullif(tp + fp, 0) AS precision,
       tp::DOUBLE / nullif(tp + fn, 0) AS tpr,
       fp::DOUBLE / nullif(fp + tn, 0) AS fpr
FROM c
