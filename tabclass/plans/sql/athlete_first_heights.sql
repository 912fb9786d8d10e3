-- Distinct heights (NULL included) numbered by the smallest athlete id holding each.
WITH f AS (SELECT height, min(athlete_id) AS first_athlete_id FROM athlete_roster GROUP BY height)
SELECT height, first_athlete_id, (row_number() OVER (ORDER BY first_athlete_id))::INTEGER AS ord FROM f
