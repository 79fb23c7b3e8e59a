-- Every stored package against the deployed one, on the distinct labelled new loans.
WITH
packages AS (FROM model_packages),
to_score AS (SELECT DISTINCT loan_id AS id, * FROM new_loans WHERE delinquent_5d IS NOT NULL),
labelled AS (
    SELECT
        artifact_version AS grp, score, delinquent_5d AS outcome,
        score >= 0.175141 AS is_flagged,
        bool_or(is_flagged AND artifact_version = '1.0.0') OVER (PARTITION BY id) AS was_flagged
    FROM ({{package_scores}}) JOIN to_score USING (id)
),
quality AS ({{score_metrics}})
SELECT
    artifact_version,
    len(features)::INT AS feature_count,
    own.row_count, own.roc_auc, own.average_precision, own.brier, own.ece, own.top20_capture,
    own.roc_auc - deployed.roc_auc AS roc_auc_change,
    own.average_precision - deployed.average_precision AS average_precision_change,
    own.brier - deployed.brier AS brier_change,
    own.ece - deployed.ece AS ece_change,
    own.top20_capture - deployed.top20_capture AS top20_capture_change,
    (SELECT count(*) FROM labelled WHERE grp = own.grp AND is_flagged AND NOT was_flagged) AS newly_flagged,
    (SELECT count(*) FROM labelled WHERE grp = own.grp AND was_flagged AND NOT is_flagged) AS newly_cleared
FROM packages
JOIN quality AS own ON own.grp = artifact_version
JOIN quality AS deployed ON deployed.grp = '1.0.0'
