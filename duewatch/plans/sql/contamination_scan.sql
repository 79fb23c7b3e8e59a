-- Each measure's widest empty gap, the values above it, and customers' steps across it.
WITH cells AS (
    SELECT source_row, msisdn, {{loan_date}} AS day, field, if(isfinite(value), value, NULL) AS value
    FROM loans_raw UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS({{measures}})))
),
gaps AS (
    SELECT field, gap_low, gap_high
    FROM (
        SELECT field, lag(value) OVER (PARTITION BY field ORDER BY value) AS gap_low, value AS gap_high
        FROM (SELECT DISTINCT field, value FROM cells WHERE value IS NOT NULL)
    )
    WHERE gap_low IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY gap_high - gap_low DESC, gap_low) = 1
),
steps AS (
    SELECT field, source_row, lag(value) OVER (PARTITION BY field, msisdn ORDER BY day, source_row) AS previous
    FROM cells
    WHERE msisdn IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL
)
SELECT
    field,
    count(value) AS value_count,
    gap_low,
    gap_high,
    if(gap_high IS NULL, NULL, count(*) FILTER (value >= gap_high)) AS above_count,
    count(previous) AS step_count,
    if(gap_high IS NULL, NULL, count(*) FILTER ((value >= gap_high) <> (previous >= gap_high))) AS jump_count
FROM cells LEFT JOIN gaps USING (field) LEFT JOIN steps USING (field, source_row)
GROUP BY field, gap_low, gap_high
