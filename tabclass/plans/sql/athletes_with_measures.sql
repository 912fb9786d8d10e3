-- Stored roster rows that have both height and weight.
SELECT * FROM athlete_roster WHERE height IS NOT NULL AND weight IS NOT NULL
