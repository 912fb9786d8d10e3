-- Accuracy of the stored flower scorer at score > 0.5.
WITH f AS (
SELECT flower_id, sepal_length, sepal_width, petal_length, petal_width,
       CASE WHEN class = 2 THEN 0 ELSE class END AS class
FROM flower_measures WHERE class IS NULL OR class <> 0
), m AS (
  SELECT * FROM f WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL
), s AS (
  SELECT flower_id, class, 1.0 / (1.0 + exp(-((SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'flower_v1' AND term = 'intercept') + sepal_length * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'flower_v1' AND term = 'sepal_length') + sepal_width * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'flower_v1' AND term = 'sepal_width') + petal_length * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'flower_v1' AND term = 'petal_length') + petal_width * (SELECT coalesce(sum(coefficient), 0) FROM coefficient_sets WHERE set_name = 'flower_v1' AND term = 'petal_width')))) AS score FROM m
)
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (score > 0.5) = (class = 1))::BIGINT AS n_correct,
       (count(*) FILTER (WHERE (score > 0.5) = (class = 1)))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM s
