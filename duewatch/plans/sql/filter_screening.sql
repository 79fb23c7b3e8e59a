-- Each predictor's profile and association with delinquency on the earlier loans.
WITH
pairs AS (SELECT feature AS grp, value AS x, delinquent_5d AS y FROM ({{feature_cells}}) WHERE pdate <= ({{screening_cutoff}})),
profiles AS (
    SELECT
        grp,
        count(*) AS row_count,
        count(*) - count(x) AS missing_count,
        missing_count / row_count AS missing_rate,
        count(DISTINCT x) AS distinct_values,
        coalesce(var_samp(x), 0) AS variance,
        max(copies) / nullif(count(x), 0) AS dominant_share,
        distinct_values <= 1 AS is_constant,
        coalesce(dominant_share >= 0.995, false) AS is_near_constant,
        nullif(corr(x, y), 'NaN'::DOUBLE) AS pearson
    FROM (SELECT *, count(x) OVER (PARTITION BY grp, x) AS copies FROM pairs)
    GROUP BY grp
)
SELECT grp AS feature, ({{screening_cutoff}}) AS cutoff_date, profiles.* EXCLUDE (grp), spearman
FROM profiles LEFT JOIN ({{rank_correlation}}) USING (grp)
