-- The usable loans with trusted labels, each with the number of its customer's loans on earlier days.
SELECT
    pdate,
    {{source_predictors}},
    rank() OVER (PARTITION BY msisdn ORDER BY pdate) - 1 AS prior_tx_count,
    (prior_tx_count > 0)::INT AS is_repeat_customer,
    delinquent_5d
FROM ({{usable_loans}})
WHERE pdate <= '2016-07-23'
