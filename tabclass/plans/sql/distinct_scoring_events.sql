-- Each scoring event once, all columns as stored.
SELECT DISTINCT * REPLACE (scored_at AT TIME ZONE 'UTC' AS scored_at, received_at AT TIME ZONE 'UTC' AS received_at) FROM model_scores
