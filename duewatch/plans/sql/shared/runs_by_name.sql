-- The experiment runs with their parameters and metrics as maps, leaving out NaN metrics.
SELECT * REPLACE (
    map_from_entries(list_filter(params, lambda entry: entry.name IS NOT NULL)) AS params,
    map_from_entries(list_filter(metrics, lambda entry: entry.name IS NOT NULL AND NOT isnan(entry.val))) AS metrics
)
FROM experiment_runs
