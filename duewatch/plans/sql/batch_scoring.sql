-- The deployed package's probabilities for every delivered row of the new loans.
SELECT
    loan_id,
    raw_score AS raw_delinquency_probability,
    score AS calibrated_delinquency_probability,
    model_name,
    artifact_version
FROM new_loans JOIN ({{scored_new_loans}}) USING (loan_id)
