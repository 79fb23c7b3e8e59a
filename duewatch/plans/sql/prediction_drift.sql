-- How far each model's scores moved from development to each later period.
WITH cells AS (
    SELECT {model_name: model_name, period: later} AS grp, period = 'development' AS is_reference, score AS value
    FROM ({{logged_scores}}) JOIN (VALUES ('holdout'), ('late')) AS periods (later) ON period IN ('development', later)
)
SELECT
    grp.*, reference_rows, current_rows, psi, ks_statistic, missingness_change_pp,
    reference_mean, current_mean, reference_median, current_median, severity
FROM ({{drift_statistics}})
WHERE current_rows > 0
