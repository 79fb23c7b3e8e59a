-- The share of each service area in development and in the holdout.
SELECT
    coalesce(pcircle, '<missing>') AS category,
    count(*) FILTER (loan_date <= '2016-07-13') AS reference_rows,
    count(*) FILTER (loan_date > '2016-07-13') AS current_rows,
    reference_rows / nullif(sum(reference_rows) OVER (), 0) AS reference_share,
    current_rows / nullif(sum(current_rows) OVER (), 0) AS current_share,
    (current_share - reference_share) * 100 AS share_change_pp
FROM (SELECT pcircle, {{loan_date}} AS loan_date FROM loans_raw)
WHERE loan_date <= '2016-07-23'
GROUP BY category
