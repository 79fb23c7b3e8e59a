-- Each distinct new loan with its winning outcome report, and what that report did.
SELECT
    loan_id, pdate, coalesce(reported, original) AS delinquent_5d, reported_at,
    CASE
        WHEN reported IS NULL THEN 'untouched'
        WHEN original IS NULL THEN 'filled'
        WHEN original = reported THEN 'confirmed'
        ELSE 'corrected'
    END AS action
FROM (SELECT DISTINCT loan_id, pdate, delinquent_5d AS original FROM new_loans)
LEFT JOIN ({{winning_reports}}) USING (loan_id)
