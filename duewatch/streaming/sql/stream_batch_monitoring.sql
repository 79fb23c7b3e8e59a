-- Each delivery week's drift status once all its loans have arrived.
WITH compared AS (
    SELECT batch_week AS batch, false AS is_reference, {{scoring_features}}, score FROM ({{scored_new_loans}})
    UNION ALL
    SELECT batch_week, true, {{scoring_features}}, score
    FROM ({{scored_features}}), (SELECT DISTINCT batch_week FROM new_loans)
    WHERE pdate <= '2016-07-13'
)
SELECT batch AS batch_week, current_rows AS row_count, * EXCLUDE (batch, reference_rows, current_rows)
FROM ({{monitoring_status}})
