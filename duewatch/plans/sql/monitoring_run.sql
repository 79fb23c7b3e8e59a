-- The deployed model's drift status and performance on the holdout.
WITH
compared AS (
    SELECT artifact_version AS batch, pdate <= '2016-07-13' AS is_reference, *
    FROM ({{scored_features}})
    WHERE pdate <= '2016-07-23'
),
labelled AS (SELECT batch AS grp, score, delinquent_5d AS outcome FROM compared WHERE NOT is_reference)
SELECT
    batch AS artifact_version, reference_rows, current_rows AS comparison_rows,
    overall_status, features_escalate, features_watch, score_psi, score_ks, score_severity,
    roc_auc, average_precision, brier, ece, top20_capture, "precision", recall, f1
FROM ({{monitoring_status}}) LEFT JOIN ({{score_metrics}}) ON grp = batch
