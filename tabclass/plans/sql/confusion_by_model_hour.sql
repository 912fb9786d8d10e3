-- Confusion counts per model and UTC hour of scoring; events received over a day late count only in n_late.
WITH ev AS (
  SELECT DISTINCT * FROM model_scores
  WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan' AND label IS NOT NULL
), t AS (
  SELECT *, epoch_us(received_at) - epoch_us(scored_at) > 86400000000 AS late,
         to_timestamp(floor(epoch_us(scored_at) / 3600000000) * 3600) AT TIME ZONE 'UTC' AS window_start
  FROM ev
)
SELECT model_name, window_start,
       count(*) FILTER (WHERE NOT late AND score >= 0.5 AND label = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE NOT late AND score >= 0.5 AND label <> 1)::BIGINT AS fp,
       count(*) FILTER (WHERE NOT late AND score < 0.5 AND label = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE NOT late AND score < 0.5 AND label <> 1)::BIGINT AS tn,
       count(*) FILTER (WHERE late)::BIGINT AS n_late
FROM t GROUP BY model_name, window_start
