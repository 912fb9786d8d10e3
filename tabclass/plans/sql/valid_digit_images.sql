-- Images with exactly 64 present pixel values and a digit target.
SELECT * FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 64
  AND len(list_filter(pixels, lambda x: x IS NULL OR x::VARCHAR LIKE '%nan')) = 0
  AND target BETWEEN 0 AND 9
