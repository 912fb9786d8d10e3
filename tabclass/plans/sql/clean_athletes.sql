-- One row per athlete, sex trimmed and lower-cased, name trimmed; unknown sex values left out.
SELECT * FROM (
  SELECT athlete_id,
       trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS name,
       nationality,
       lower(trim(sex, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS sex,
       dob,
       height,
       weight,
       sport,
       gold,
       silver,
       bronze
  FROM (SELECT DISTINCT * FROM athlete_roster)
) WHERE sex IN ('female', 'male')
