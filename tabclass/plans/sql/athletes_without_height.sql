-- Stored roster rows whose height is missing.
SELECT * FROM athlete_roster WHERE height IS NULL
