-- Stored rows, repeated deliveries and unusable-event reasons per model.
WITH stored AS (
  SELECT model_name, count(*) AS n_rows FROM model_scores GROUP BY model_name
), ev AS (
  SELECT DISTINCT score_id, model_name, label, score FROM model_scores
), per AS (
  SELECT model_name, count(*) AS n_events,
         count(*) FILTER (WHERE label IS NULL) AS n_null_label,
         count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (0, 1)) AS n_bad_label,
         count(*) FILTER (WHERE score IS NULL) AS n_null_score,
         count(*) FILTER (WHERE score::VARCHAR LIKE '%nan') AS n_nan_score,
         count(*) FILTER (WHERE score::VARCHAR NOT LIKE '%nan' AND (score < 0 OR score > 1)) AS n_out_of_range,
         count(*) FILTER (WHERE label IN (0, 1) AND score::VARCHAR NOT LIKE '%nan' AND score >= 0 AND score <= 1) AS n_valid
  FROM ev GROUP BY model_name
)
SELECT s.model_name, s.n_rows::BIGINT AS n_rows, (s.n_rows - p.n_events)::BIGINT AS n_repeated,
       p.n_events::BIGINT AS n_events, p.n_null_label::BIGINT AS n_null_label,
       p.n_bad_label::BIGINT AS n_bad_label, p.n_null_score::BIGINT AS n_null_score,
       p.n_nan_score::BIGINT AS n_nan_score, p.n_out_of_range::BIGINT AS n_out_of_range,
       p.n_valid::BIGINT AS n_valid
FROM stored s JOIN per p ON s.model_name IS NOT DISTINCT FROM p.model_name
