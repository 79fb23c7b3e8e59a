-- Each known loan's latest matured outcome report; at one instant, delinquent beats repaid.
SELECT loan_id, reported_at, delinquent_5d AS reported
FROM outcome_updates JOIN (SELECT DISTINCT loan_id, pdate FROM new_loans) USING (loan_id)
WHERE delinquent_5d IS NOT NULL AND epoch_us(reported_at) >= epoch_us(pdate + 5)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC, delinquent_5d DESC) = 1
