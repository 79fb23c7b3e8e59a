-- The two monitored populations, which are published only if no loan lies outside them.
SELECT
    population,
    count(row_id) AS row_count,
    count(*) FILTER (delinquent_5d = 1) AS delinquent_rows,
    min(pdate) AS start_date,
    max(pdate) AS end_date,
    NOT EXISTS (FROM loan_features WHERE pdate > '2016-07-23') AS published
FROM (VALUES ('development_reference', 'development'), ('final_holdout', 'holdout'), ('outside', 'late'))
    AS populations (population, period)
LEFT JOIN loan_features ON period = {{period}}
GROUP BY population
