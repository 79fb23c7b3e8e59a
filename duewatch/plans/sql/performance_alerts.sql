-- How much each model's ranking, recall and Brier score worsened from development to holdout.
WITH
measured AS (
    FROM (SELECT * REPLACE (if(observed_rate > 0, recall, NULL) AS recall) FROM ({{labelled_performance}}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, recall, brier))
),
limits (metric, direction, watch, escalate) AS (
    VALUES ('roc_auc', 1, 0.03, 0.05), ('recall', 1, 0.05, 0.10), ('brier', -1, 0.02, 0.04)
),
graded AS (
    SELECT
        model_name, metric, earlier.value AS reference_value, later.value AS current_value,
        direction * (earlier.value - later.value) AS worsening,
        CASE WHEN round(worsening, 12) >= escalate THEN 'escalate' WHEN round(worsening, 12) >= watch THEN 'watch' ELSE 'ok' END
            AS severity
    FROM measured AS earlier JOIN measured AS later USING (model_name, metric) JOIN limits USING (metric)
    WHERE earlier.period = 'development' AND later.period = 'holdout'
)
SELECT *, arg_max(severity, list_position(['ok', 'watch', 'escalate'], severity)) OVER (PARTITION BY model_name) AS model_status
FROM graded
