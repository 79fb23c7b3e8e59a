-- The riskiest fifth of each week's distinct new loans.
SELECT
    loan_id, batch_week,
    row_number() OVER (PARTITION BY batch_week ORDER BY score DESC, raw_score DESC, loan_id) AS priority_rank,
    count(*) OVER (PARTITION BY batch_week) AS batch_rows,
    raw_score,
    score AS calibrated_score,
    score >= 0.175141 AS flagged
FROM ({{scored_new_loans}})
QUALIFY priority_rank <= ceil(batch_rows / 5)
