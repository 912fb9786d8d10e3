-- Five contiguous folds of the usable images by image id, the first n mod 5 one larger.
WITH v AS (
SELECT * FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 64
  AND len(list_filter(pixels, lambda x: x IS NULL OR x::VARCHAR LIKE '%nan')) = 0
  AND target BETWEEN 0 AND 9
), r AS (
  SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS i, count(*) OVER () AS n FROM v
)
SELECT image_id,
       (CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
             ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END)::INTEGER AS fold
FROM r
