-- Each loan date's confusion counts and Brier score once all loans and reports have arrived.
SELECT
    pdate,
    count(*) AS loans,
    count(reported) AS matured_loans,
    count(*) FILTER (score >= 0.175141 AND reported = 1) AS tp,
    count(*) FILTER (score >= 0.175141 AND reported = 0) AS fp,
    count(*) FILTER (score < 0.175141 AND reported = 1) AS fn,
    count(*) FILTER (score < 0.175141 AND reported = 0) AS tn,
    avg((score - reported) ^ 2) AS brier
FROM ({{scored_new_loans}}) LEFT JOIN ({{winning_reports}}) USING (loan_id)
GROUP BY pdate
