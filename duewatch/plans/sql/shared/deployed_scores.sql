-- The rows of to_score with the deployed package's raw_score and calibrated score.
WITH packages AS ({{deployed_package}})
FROM to_score JOIN ({{package_scores}}) USING (id)
