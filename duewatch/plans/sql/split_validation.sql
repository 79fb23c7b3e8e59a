-- The three chronological populations and how many of their loans go to development customers.
WITH loans AS (
    SELECT *, {{period}} AS population, min(pdate) OVER (PARTITION BY msisdn) <= '2016-07-13' AS seen
    FROM ({{usable_loans}})
)
SELECT
    population,
    min(pdate) AS start_date,
    max(pdate) AS end_date,
    count(*) AS row_count,
    count(*) FILTER (label = 0) AS delinquent_rows,
    avg(delinquent_5d) AS delinquency_rate,
    count(*) FILTER (seen) AS seen_rows,
    avg((NOT seen)::INT) AS unseen_share,
    CASE population
        WHEN 'holdout' THEN start_date = '2016-07-14' AND end_date = '2016-07-23'
        WHEN 'late' THEN delinquent_rows = 0
        ELSE true
    END AS check_passed
FROM loans
GROUP BY population
