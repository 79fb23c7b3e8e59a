-- Volume, rates and medians per quarter of each month.
SELECT
    strftime(pdate, '%Y-%m') AS month,
    ['days_01_07', 'days_08_15', 'days_16_23', 'days_24_end'][day(pdate) // 8 + 1] AS month_position,
    count(*) AS records,
    avg(delinquent_5d) AS delinquency_rate,
    avg(is_repeat_customer) AS repeat_customer_share,
    median(COLUMNS('prior_tx_count|daily_decr..|rental..')) AS "\0_median"
FROM ({{spend_and_balances}})
GROUP BY ALL
