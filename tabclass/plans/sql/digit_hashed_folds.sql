-- Five shuffled folds of the usable images: floor(5 * u(0, image_id)).
WITH v AS (
SELECT * FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 64
  AND len(list_filter(pixels, lambda x: x IS NULL OR x::VARCHAR LIKE '%nan')) = 0
  AND target BETWEEN 0 AND 9
)
SELECT image_id, floor(5 * ('0x' || substr(md5('0:' || image_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0)::INTEGER AS fold FROM v
