-- Mean and population deviation of per-seed accuracy per model, ranked by the mean.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, run_seed, label, score FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), s AS (
  SELECT model_name, run_seed,
         (count(*) FILTER (WHERE (score > 0.5) = (label = 1)))::DOUBLE / count(*) AS accuracy
  FROM ev GROUP BY model_name, run_seed
), m AS (
  SELECT model_name, count(*)::INTEGER AS n_seeds, avg(accuracy) AS mean_accuracy,
         stddev_pop(accuracy) AS std_accuracy
  FROM s GROUP BY model_name
)
SELECT *, (rank() OVER (ORDER BY mean_accuracy DESC))::INTEGER AS rank FROM m
