-- The model-ready loans with the deployed package's scores.
WITH to_score AS (SELECT row_id AS id, * FROM loan_features)
FROM ({{deployed_scores}})
