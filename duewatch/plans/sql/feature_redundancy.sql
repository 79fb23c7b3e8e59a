-- The rank correlation of every pair of predictors on the earlier loans.
WITH
columns AS (SELECT list(column_name) AS names FROM (DESCRIBE loan_features)),
cells AS (
    SELECT row_id, feature, value, list_position(names, feature) AS position
    FROM ({{feature_cells}}), columns
    WHERE pdate <= ({{screening_cutoff}})
),
pairs AS (
    SELECT one.position * 100 + other.position AS grp, one.feature AS feature_1, other.feature AS feature_2,
        one.value AS x, other.value AS y
    FROM cells AS one JOIN cells AS other USING (row_id)
    WHERE one.position < other.position
)
SELECT
    feature_1, feature_2,
    coalesce(pair_rows, 0) AS pair_rows,
    spearman,
    coalesce(abs(spearman) >= 0.90, false) AS redundant,
    identical
FROM (SELECT grp, feature_1, feature_2, bool_and(x IS NOT DISTINCT FROM y) AS identical FROM pairs GROUP BY ALL)
LEFT JOIN ({{rank_correlation}}) USING (grp)
