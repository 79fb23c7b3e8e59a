-- One wide row per run with the headline parameters and metrics.
SELECT
    run_id, experiment, run_name, status,
    epoch_ms(start_time) AT TIME ZONE 'UTC' AS start_time,
    epoch_ms(end_time) AT TIME ZONE 'UTC' AS end_time,
    params['config_id'] AS param__config_id,
    params['fold'] AS param__fold,
    params['learning_rate'] AS param__learning_rate,
    params['max_depth'] AS param__max_depth,
    params['min_samples_leaf'] AS param__min_samples_leaf,
    params['model'] AS param__model,
    metrics['average_precision'] AS metric__average_precision,
    metrics['brier'] AS metric__brier,
    metrics['ece_10bin'] AS metric__ece_10bin,
    metrics['roc_auc'] AS metric__roc_auc,
    metrics['top20_capture'] AS metric__top20_capture,
    count(*) OVER (PARTITION BY experiment) AS experiment_run_count
FROM ({{runs_by_name}})
