-- The density of each model's scores per period over thirty equal bins.
WITH scores AS (
    SELECT model_name, period, score, least(29, floor(30 * score)) AS bin FROM ({{logged_scores}}) WHERE score BETWEEN 0 AND 1
)
SELECT
    model_name, period, bin::INT AS bin, bin / 30 AS lower_edge, (bin + 1) / 30 AS upper_edge,
    count(score) AS row_count,
    30 * count(score) / sum(count(score)) OVER (PARTITION BY model_name, period) AS density
FROM (SELECT DISTINCT model_name, period FROM scores)
CROSS JOIN range(30) AS bins (bin)
LEFT JOIN scores USING (model_name, period, bin)
GROUP BY model_name, period, bin
