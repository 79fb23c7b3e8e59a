-- What the logged events show of each preparation run.
WITH screened AS (
    SELECT
        *,
        coalesce(details, '{}') AS text,
        CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', json_keys(text), NULL) END AS detail_keys,
        coalesce(NOT list_has_any(detail_keys, ['msisdn', 'original_value', 'raw_identifier', 'customer_id']), false)
            AS logged
    FROM (SELECT DISTINCT * FROM audit_events)
),
events AS (
    SELECT
        *,
        (stage = 'model_dataset' AND NOT EXISTS (
            FROM screened gate
            WHERE gate.logged AND gate.run_id = own.run_id AND gate.timestamp_utc <= own.timestamp_utc
                AND gate.stage = 'interim_validation' AND gate.status = 'passed'
        )) OR (event_type = 'etl_run' AND status = 'completed' AND NOT EXISTS (
            FROM screened gate
            WHERE gate.logged AND gate.run_id = own.run_id AND gate.timestamp_utc <= own.timestamp_utc
                AND gate.stage = 'processed_validation' AND gate.status = 'passed'
        )) AS unproven
    FROM screened own
)
SELECT
    run_id,
    count(*) FILTER (logged) AS logged_events,
    count(*) FILTER (NOT logged) AS rejected_events,
    min(timestamp_utc) FILTER (logged) AS first_event_at,
    max(timestamp_utc) FILTER (logged) AS last_event_at,
    coalesce(last(status ORDER BY timestamp_utc, status)
        FILTER (logged AND event_type = 'etl_run' AND status IN ('completed', 'failed')), 'unfinished') AS outcome,
    array_to_string(list_filter(
        ['raw_validation', 'cleaning', 'interim_validation', 'model_dataset', 'processed_validation', 'representation'],
        lambda name: NOT list_contains(list(if(logged, stage, '')), name)), ',') AS missing_stages,
    bool_or(logged AND unproven) AS gate_unproven
FROM events
GROUP BY run_id
