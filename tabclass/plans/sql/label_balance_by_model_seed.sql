-- Positives, negatives and positive share per model and run seed.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, run_seed, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
)
SELECT model_name, run_seed,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos,
       count(*) FILTER (WHERE label <> 1)::BIGINT AS n_neg,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS pos_share
FROM ev GROUP BY model_name, run_seed
