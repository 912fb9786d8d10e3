-- Stored rows and rows missing height, weight or sport in the athlete roster.
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE height IS NULL OR height::VARCHAR LIKE '%nan')::BIGINT AS height_missing,
       count(*) FILTER (WHERE weight IS NULL OR weight::VARCHAR LIKE '%nan')::BIGINT AS weight_missing,
       count(*) FILTER (WHERE sport IS NULL)::BIGINT AS sport_missing
FROM athlete_roster
