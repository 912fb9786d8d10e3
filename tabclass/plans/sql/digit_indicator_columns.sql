-- Ten 0/1 digit indicator columns for images whose target is 0..9.
SELECT image_id, (target = 0)::INTEGER AS "0", (target = 1)::INTEGER AS "1", (target = 2)::INTEGER AS "2", (target = 3)::INTEGER AS "3", (target = 4)::INTEGER AS "4", (target = 5)::INTEGER AS "5", (target = 6)::INTEGER AS "6", (target = 7)::INTEGER AS "7", (target = 8)::INTEGER AS "8", (target = 9)::INTEGER AS "9"
FROM digit_images WHERE target BETWEEN 0 AND 9
