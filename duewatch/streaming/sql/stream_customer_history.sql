-- Every customer's loan days once all loans have arrived.
SELECT
    msisdn, pdate,
    count(*) AS loans_on_date,
    (sum(count(*)) OVER timeline - count(*))::BIGINT AS prior_tx_count,
    (prior_tx_count > 0)::INT AS is_repeat_customer,
    min(pdate) OVER timeline AS first_seen,
    (pdate - first_seen)::INT AS history_days
FROM (SELECT msisdn, label, {{loan_date}} AS pdate FROM loans_raw)
WHERE msisdn IS NOT NULL AND pdate IS NOT NULL AND label IN (0, 1)
GROUP BY msisdn, pdate
WINDOW timeline AS (PARTITION BY msisdn ORDER BY pdate)
