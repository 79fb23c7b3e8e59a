-- Volume, rates, and the mean and median of history, spend and balances per day.
SELECT
    pdate,
    strftime(pdate, '%Y-%m') AS month,
    day(pdate)::INT AS day_of_month,
    (pdate - min(pdate) OVER ())::INT AS days_since_start,
    count(*) AS records,
    avg(delinquent_5d) AS delinquency_rate,
    avg(is_repeat_customer) AS repeat_customer_share,
    avg(COLUMNS('prior_tx_count|daily_decr..|rental..')) AS "\0_mean",
    median(COLUMNS('prior_tx_count|daily_decr..|rental..')) AS "\0_median"
FROM ({{spend_and_balances}})
GROUP BY pdate
