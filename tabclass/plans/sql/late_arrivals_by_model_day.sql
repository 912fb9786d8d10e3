-- Events, events over a day late and the longest delay per model and UTC day of scoring.
WITH ev AS (
  SELECT DISTINCT score_id, model_name, scored_at, received_at FROM model_scores
)
SELECT model_name, (scored_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE delay > 86400)::BIGINT AS n_late,
       max(delay)::BIGINT AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(scored_at)) / 1000000)::BIGINT AS delay FROM ev)
GROUP BY 1, 2
