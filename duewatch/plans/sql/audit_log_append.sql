-- Whether each offered event is appended, refused for an identifier key, or malformed.
WITH screened AS (
    SELECT
        * EXCLUDE (details),
        coalesce(details, '{}') AS text,
        CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', json_keys(text), NULL) END AS detail_keys,
        list_sort(list_intersect(detail_keys, ['msisdn', 'original_value', 'raw_identifier', 'customer_id'])) AS found
    FROM audit_events
)
SELECT
    run_id, timestamp_utc, event_type, stage, status,
    CASE WHEN detail_keys IS NULL THEN 'malformed' WHEN len(found) > 0 THEN 'refused' ELSE 'appended' END AS outcome,
    if(outcome = 'refused', array_to_string(found, ','), NULL) AS forbidden_keys
FROM screened
