-- Compares the two sides of each grp in cells (grp, is_reference, value), where missing values are null.
WITH
sides AS (
    SELECT
        grp,
        count(*) FILTER (is_reference) AS reference_rows,
        count(*) FILTER (NOT is_reference) AS current_rows,
        count(value) FILTER (is_reference) AS reference_values,
        count(value) FILTER (NOT is_reference) AS current_values,
        avg((value IS NULL)::INT) FILTER (is_reference) AS reference_missing_rate,
        avg((value IS NULL)::INT) FILTER (NOT is_reference) AS current_missing_rate,
        100 * abs(reference_values * current_rows - current_values * reference_rows)
            / nullif(reference_rows * current_rows, 0) AS missingness_change_pp,
        avg(value) FILTER (is_reference) AS reference_mean,
        avg(value) FILTER (NOT is_reference) AS current_mean,
        median(value) FILTER (is_reference) AS reference_median,
        median(value) FILTER (NOT is_reference) AS current_median,
        reference_values > 0 AND current_values > 0 AS comparable
    FROM cells
    GROUP BY grp
),
deciles AS (
    SELECT grp, (len(sorted) - 1) * step AS tenths, sorted[tenths // 10 + 1] AS low, sorted[(tenths + 9) // 10 + 1] AS high
    FROM (SELECT grp, list(value ORDER BY value) AS sorted FROM cells WHERE is_reference AND value NOTNULL GROUP BY grp),
        range(11) AS steps (step)
),
edges AS (SELECT grp, list_sort(list(DISTINCT low + (high - low) * (tenths % 10) / 10)) AS edges FROM deciles GROUP BY grp),
cuts AS (
    SELECT grp, len(edges) > 2 AS has_cuts, coalesce(if(len(edges) = 1, edges, edges[2:-2]), []) AS cuts
    FROM sides LEFT JOIN edges USING (grp)
),
binned AS (
    SELECT grp, is_reference, len(list_filter(cuts, lambda cut: value >= cut)) AS bin
    FROM cells JOIN cuts USING (grp)
    WHERE value IS NOT NULL
),
bins AS (
    SELECT grp, bin, count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c
    FROM (SELECT grp, unnest(range(len(cuts) + 1)) AS bin FROM cuts) LEFT JOIN binned USING (grp, bin)
    GROUP BY grp, bin
),
shares (grp, smoothing, r, c) AS (
    SELECT
        grp, 'counts',
        greatest(r, 1e-6) / sum(greatest(r, 1e-6)) OVER (PARTITION BY grp),
        greatest(c, 1e-6) / sum(greatest(c, 1e-6)) OVER (PARTITION BY grp)
    FROM bins
    UNION ALL
    SELECT grp, 'shares', greatest(r / reference_values, 1e-6), greatest(c / current_values, 1e-6)
    FROM bins JOIN sides USING (grp) WHERE comparable
    UNION ALL
    SELECT grp, 'missing_bin', greatest(r / reference_rows, 1e-6), greatest(c / current_rows, 1e-6)
    FROM (
        SELECT grp, r, c FROM bins
        UNION ALL SELECT grp, reference_rows - reference_values, current_rows - current_values FROM sides
    ) JOIN sides USING (grp)
    WHERE reference_rows > 0 AND current_rows > 0
),
indexes AS (PIVOT shares ON smoothing IN ('counts', 'shares', 'missing_bin') USING sum((c - r) * ln(c / r)) GROUP BY grp),
gaps AS (
    SELECT
        grp,
        abs(sum(is_reference::INT) OVER rising / reference_values
            - sum((NOT is_reference)::INT) OVER rising / current_values) AS gap
    FROM cells JOIN sides USING (grp)
    WHERE comparable AND value IS NOT NULL
    WINDOW rising AS (PARTITION BY grp ORDER BY value)
)
SELECT
    sides.*,
    ks_statistic,
    if(comparable AND has_cuts, counts, NULL) AS psi,
    if(comparable, if(has_cuts, shares, 0), NULL) AS psi_clipped_shares,
    missing_bin AS psi_with_missing_bin,
    CASE
        WHEN psi >= 0.25 OR missingness_change_pp >= 5 THEN 'escalate'
        WHEN psi >= 0.10 OR missingness_change_pp >= 2 THEN 'watch'
        ELSE 'ok'
    END AS severity
FROM sides
JOIN cuts USING (grp)
LEFT JOIN indexes USING (grp)
LEFT JOIN (SELECT grp, max(gap) AS ks_statistic FROM gaps GROUP BY grp) USING (grp)
