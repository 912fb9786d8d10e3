-- Strict and inclusive 0/1 predictions at 0.5 for every distinct scored event.
SELECT DISTINCT score_id, model_name, label,
       CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred_strict,
       CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred_inclusive
FROM model_scores WHERE score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan'
