-- Share and delinquency of first-time and returning borrowers, overall and per month.
WITH groups AS (
    SELECT
        period,
        if(is_repeat_customer = 1, 'returning', 'first_time') AS borrower_group,
        count(*) AS row_count,
        avg(delinquent_5d) AS delinquency_rate
    FROM (SELECT unnest(['all', strftime(pdate, '%Y-%m')]) AS period, * FROM loan_features)
    GROUP BY ALL
)
SELECT
    *,
    row_count / sum(row_count) OVER same_period AS share,
    max(delinquency_rate) FILTER (borrower_group = 'returning') OVER same_period
        - max(delinquency_rate) FILTER (borrower_group = 'first_time') OVER same_period AS rate_difference
FROM groups
WINDOW same_period AS (PARTITION BY period)
