-- Walks every row of to_score (id, scoring features) down every tree of every row of packages.
WITH RECURSIVE
inputs AS (
    SELECT artifact_version, id, feature, coalesce(if(isnan(value), NULL, value), fill_value) AS value
    FROM (SELECT id, {{scoring_features}} FROM to_score)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({{scoring_features}}))
    JOIN (SELECT artifact_version, unnest(features, recursive := true) FROM packages) ON feature = name
),
tree_nodes AS (SELECT artifact_version, unnest(nodes, recursive := true) FROM packages),
walk AS (
    SELECT artifact_version, id, tree, node FROM to_score, tree_nodes WHERE node = 0
    UNION ALL
    SELECT artifact_version, id, tree, if(value <= threshold, left_node, right_node)
    FROM walk
    JOIN tree_nodes USING (artifact_version, tree, node)
    JOIN inputs USING (artifact_version, id, feature)
),
raw_scores AS (
    SELECT artifact_version, id, avg(probability) AS raw_score
    FROM walk JOIN tree_nodes USING (artifact_version, tree, node)
    WHERE feature IS NULL
    GROUP BY ALL
),
segments AS (
    SELECT
        *,
        list_filter(knots, lambda knot: knot.raw <= raw_score)[-1] AS low,
        list_filter(knots, lambda knot: knot.raw > raw_score)[1] AS high
    FROM raw_scores JOIN (SELECT artifact_version, model_name, knots FROM packages) USING (artifact_version)
)
SELECT
    artifact_version, model_name, id, raw_score,
    coalesce(
        low.calibrated + (high.calibrated - low.calibrated) / (high.raw - low.raw) * (raw_score - low.raw),
        low.calibrated,
        high.calibrated
    ) AS score
FROM segments
