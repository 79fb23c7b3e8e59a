-- The scoring features of the late loans against those of the loans with trusted labels.
WITH
cells AS (
    SELECT grp, pdate <= '2016-07-23' AS is_reference, value
    FROM ({{usable_loans}}) UNPIVOT INCLUDE NULLS (value FOR grp IN ({{scoring_features}}))
),
labelled AS (
    SELECT grp, min(value) AS labelled_min, max(value) AS labelled_max,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
    FROM cells WHERE is_reference
    GROUP BY grp
),
late AS (
    SELECT grp, min(value) AS late_min, max(value) AS late_max,
        avg(if(value < labelled_min OR value > labelled_max, 1, 0)) FILTER (labelled_min IS NOT NULL) AS out_of_range_rate
    FROM cells LEFT JOIN labelled USING (grp) WHERE NOT is_reference
    GROUP BY grp
)
SELECT
    grp AS feature,
    reference_missing_rate AS labelled_missing_rate, current_missing_rate AS late_missing_rate,
    labelled_min, labelled_max, reference_median AS labelled_median,
    late_min, late_max, current_median AS late_median,
    out_of_range_rate,
    (current_median - reference_median) / nullif(iqr, 0) AS robust_shift,
    psi_with_missing_bin AS psi,
    ['low', 'moderate', 'high'][1 + (psi_with_missing_bin >= 0.10)::INT + (psi_with_missing_bin >= 0.25)::INT] AS psi_band,
    coalesce(missingness_change_pp >= 1 OR out_of_range_rate >= 0.01, false) AS material_shift
FROM ({{drift_statistics}}) LEFT JOIN labelled USING (grp) LEFT JOIN late USING (grp)
