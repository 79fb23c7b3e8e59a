-- The deployed model's clipped scores on the usable holdout and late loans.
WITH to_score AS (SELECT source_row AS id, * FROM ({{usable_loans}}) WHERE pdate > '2016-07-13')
SELECT
    {{period}} AS population,
    count(*) AS row_count,
    avg(clipped) AS mean_score,
    stddev_pop(clipped) AS std_score,
    quantile_cont(clipped, 0.05) AS p05,
    quantile_cont(clipped, 0.25) AS p25,
    quantile_cont(clipped, 0.50) AS p50,
    quantile_cont(clipped, 0.75) AS p75,
    quantile_cont(clipped, 0.95) AS p95
FROM (SELECT pdate, least(greatest(score, 1e-6), 1 - 1e-6) AS clipped FROM ({{deployed_scores}}))
GROUP BY population
