-- The column-drift entries of the outside tool's reports that carry a number.
WITH
reports AS (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.metrics[*]') END AS listed FROM drift_reports),
entries AS (SELECT report_id, generate_subscripts(listed, 1)::INT AS entry_no, created_at, unnest(listed) AS entry FROM reports)
SELECT
    report_id, entry_no, created_at,
    entry ->> '$.config.column' AS column_name,
    try_cast(entry ->> '$.value' AS DOUBLE) AS psi,
    if(json_type(entry, '$.config.threshold') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (entry ->> '$.config.threshold')::DOUBLE, 0.10)
        AS threshold,
    psi >= threshold AS drifted
FROM entries
WHERE (entry ->> '$.config.type') = 'ValueDrift'
    AND column_name IS NOT NULL
    AND json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
