-- Flowers of classes other than 0 (NULL kept), class 2 recoded to 0.
SELECT flower_id, sepal_length, sepal_width, petal_length, petal_width,
       CASE WHEN class = 2 THEN 0 ELSE class END AS class
FROM flower_measures WHERE class IS NULL OR class <> 0
