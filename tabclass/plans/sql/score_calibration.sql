SELECT model_name, least(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda k: score >= k::DOUBLE)), 9)::INT AS band,
       count(*) AS n_rows, avg(score) AS mean_score, avg((label = 1)::INT) AS pos_share
FROM (SELECT DISTINCT score_id, model_name, label, score FROM model_scores)
WHERE label IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY ALL
