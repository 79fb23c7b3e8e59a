-- The stability index over deciles and over equal-width bins, and whether the two agree.
WITH
cells AS (
    SELECT grp, pdate <= '2016-07-13' AS is_reference, if(isnan(value), NULL, value) AS value
    FROM ({{scored_features}}) UNPIVOT INCLUDE NULLS (value FOR grp IN ({{scoring_features}}, score))
    WHERE pdate <= '2016-07-23'
),
ranges AS (
    SELECT grp, min(value) AS low, max(value) AS high
    FROM cells WHERE value IS NOT NULL
    GROUP BY grp HAVING high > low AND count(DISTINCT is_reference) = 2
),
placed AS (
    SELECT grp, is_reference, least(9, floor(10 * (value - low) / (high - low))) AS bin
    FROM cells JOIN ranges USING (grp) WHERE value IS NOT NULL
),
floored AS (
    SELECT
        grp,
        greatest(count(*) FILTER (is_reference), 1e-6) AS reference_count,
        greatest(count(*) FILTER (NOT is_reference), 1e-6) AS current_count,
        reference_count / sum(reference_count) OVER (PARTITION BY grp) AS r,
        current_count / sum(current_count) OVER (PARTITION BY grp) AS c
    FROM ranges CROSS JOIN range(10) AS steps (bin) LEFT JOIN placed USING (grp, bin)
    GROUP BY grp, bin
)
SELECT
    grp AS column_name, psi AS decile_psi, equal_width_psi,
    CASE
        WHEN psi >= 0.10 AND equal_width_psi >= 0.10 THEN 'both'
        WHEN psi >= 0.10 THEN 'decile_only'
        WHEN equal_width_psi >= 0.10 THEN 'equal_width_only'
        ELSE 'neither'
    END AS agreement,
    count(*) FILTER (equal_width_psi >= 0.10) OVER () >= count(*) OVER () / 2 AS dataset_drift
FROM ({{drift_statistics}})
LEFT JOIN (SELECT grp, sum((c - r) * ln(c / r)) AS equal_width_psi FROM floored GROUP BY grp) USING (grp)
