-- The distinct new loans with the deployed package's scores.
WITH to_score AS (SELECT DISTINCT loan_id AS id, * FROM new_loans)
FROM ({{deployed_scores}})
