-- One drift status per batch of compared (batch, is_reference, scoring features, score).
WITH cells AS (
    SELECT {batch: batch, feature: feature} AS grp, is_reference, if(isnan(value), NULL, value) AS value
    FROM compared UNPIVOT INCLUDE NULLS (value FOR feature IN ({{scoring_features}}, score))
)
SELECT
    batch,
    max(reference_rows) AS reference_rows,
    max(current_rows) AS current_rows,
    arg_max(severity, list_position(['ok', 'watch', 'escalate'], severity)) AS overall_status,
    coalesce(string_agg(feature ORDER BY position) FILTER (severity = 'escalate' AND position > 0), '') AS features_escalate,
    coalesce(string_agg(feature ORDER BY position) FILTER (severity = 'watch' AND position > 0), '') AS features_watch,
    max(psi) FILTER (feature <> 'score') AS max_feature_psi,
    max(current_mean) FILTER (feature = 'score') AS mean_score,
    max(psi) FILTER (feature = 'score') AS score_psi,
    max(ks_statistic) FILTER (feature = 'score') AS score_ks,
    max(severity) FILTER (feature = 'score') AS score_severity
FROM (SELECT grp.*, * FROM ({{drift_statistics}}))
LEFT JOIN ({{deployed_inputs}}) USING (feature)
GROUP BY batch
