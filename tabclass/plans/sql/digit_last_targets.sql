-- Targets of the five largest image ids, numbered in ascending id order.
SELECT image_id, target, (row_number() OVER (ORDER BY image_id))::INTEGER AS ord
FROM (SELECT image_id, target FROM digit_images ORDER BY image_id DESC LIMIT 5)
