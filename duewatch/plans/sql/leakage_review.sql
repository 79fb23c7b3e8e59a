-- Signs of leakage in each scoring feature: closeness to the target, copies and protected names.
WITH
cells AS (FROM ({{feature_cells}}) SEMI JOIN ({{deployed_inputs}}) USING (feature)),
profiles AS (
    SELECT
        feature,
        count(*) - count(value) AS missing_count,
        missing_count / count(*) AS missing_rate,
        count(DISTINCT value) AS distinct_values,
        nullif(corr(value, delinquent_5d), 'NaN'::DOUBLE) AS pearson,
        coalesce(abs(pearson) >= 0.95, false) AS near_deterministic,
        list(value ORDER BY row_id) AS content
    FROM cells
    GROUP BY feature
),
flags AS (
    SELECT
        * EXCLUDE (content),
        (
            SELECT coalesce(string_agg(other.feature, ';' ORDER BY other.feature), '')
            FROM profiles AS other
            WHERE other.feature <> profiles.feature AND other.content IS NOT DISTINCT FROM profiles.content
        ) AS duplicate_of,
        coalesce(array_to_string(list_filter(
            ['age', 'disability', 'ethnicity', 'gender', 'marital', 'nationality', 'pregnancy', 'race', 'religion', 'sex'],
            lambda term: contains(lower(feature), term)
        ), ';'), '') AS name_hits
    FROM profiles
)
SELECT *, if(bool_or(near_deterministic OR duplicate_of || name_hits <> '') OVER (), 'review_required', 'pass') AS status
FROM flags
