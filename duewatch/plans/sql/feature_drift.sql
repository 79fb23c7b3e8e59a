-- How far each scoring feature moved from development to holdout.
WITH cells AS (
    SELECT feature AS grp, pdate <= '2016-07-13' AS is_reference, if(isnan(value), NULL, value) AS value
    FROM loan_features UNPIVOT INCLUDE NULLS (value FOR feature IN ({{scoring_features}}))
    WHERE pdate <= '2016-07-23'
)
SELECT
    grp AS feature, psi, ks_statistic, reference_missing_rate, current_missing_rate, missingness_change_pp,
    reference_mean, current_mean, severity
FROM ({{drift_statistics}})
