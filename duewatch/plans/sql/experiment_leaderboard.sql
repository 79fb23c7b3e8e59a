-- The settings of each experiment and model, ranked on the latest finished run of every fold.
WITH
latest AS (
    SELECT experiment, params['model'] AS model, params['config_id'] AS config_id, params['fold'] AS fold, metrics
    FROM ({{runs_by_name}})
    WHERE status = 'FINISHED' AND model || config_id || fold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, model, config_id, fold ORDER BY start_time DESC, run_id DESC) = 1
),
settings AS (
    SELECT
        experiment, model, config_id,
        count(*)::INT AS folds,
        avg(metrics['roc_auc']) AS mean_roc_auc,
        min(metrics['roc_auc']) AS min_roc_auc,
        stddev_samp(metrics['roc_auc']) AS std_roc_auc,
        avg(metrics['top20_capture']) AS mean_top20_capture,
        avg(metrics['brier']) AS mean_brier
    FROM latest
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS config_rank, mean_roc_auc - first(mean_roc_auc) OVER ranking AS roc_auc_vs_best
FROM settings
WINDOW ranking AS (
    PARTITION BY experiment, model
    ORDER BY round(mean_roc_auc, 12) DESC, round(mean_top20_capture, 12) DESC, round(mean_brier, 12), config_id
)
