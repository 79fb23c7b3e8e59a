-- The latest fifth of the loans against the earlier ones, per predictor and for the target.
WITH
cells AS (
    SELECT grp, pdate <= ({{screening_cutoff}}) AS is_reference, if(isnan(value), NULL, value) AS value
    FROM loan_features UNPIVOT INCLUDE NULLS (value FOR grp IN ({{predictors}}, delinquent_5d))
),
scaled AS (
    SELECT *, ks_statistic * sqrt(reference_values * current_values / (reference_values + current_values)) AS x
    FROM ({{drift_statistics}})
),
tested AS (
    SELECT *, if(x < 0.05, 1, 2 * list_sum(list_transform(range(1, 200), lambda k: pow(-1, k - 1) * exp(-2 * k * k * x * x))))
        AS tail
    FROM scaled
)
SELECT
    grp AS feature,
    ({{screening_cutoff}}) AS cutoff_date,
    reference_missing_rate AS earlier_missing_rate, current_missing_rate AS later_missing_rate,
    reference_mean AS earlier_mean, current_mean AS later_mean,
    reference_median AS earlier_median, current_median AS later_median,
    ks_statistic,
    if(tail < 1e-12, 0, tail) AS ks_pvalue,
    psi_clipped_shares AS psi
FROM tested
