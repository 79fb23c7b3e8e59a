-- Weekly share, flag rate and error rates of each borrower group under each model.
WITH scores AS (
    SELECT
        model_name, score,
        date_trunc('week', pdate)::DATE AS week_start,
        CASE WHEN is_repeat_customer = 1 THEN 'returning' WHEN is_repeat_customer IS NULL THEN 'unknown' ELSE 'first_time' END
            AS borrower_group,
        (score >= 0.175141)::INT AS flagged,
        if(period = 'late', NULL, outcome) AS trusted
    FROM ({{logged_scores}})
    WHERE score IS NOT NULL
)
SELECT
    model_name, week_start, borrower_group,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, week_start) AS share,
    avg(flagged) AS flagged_rate,
    count(trusted) AS trusted_rows,
    avg(flagged) FILTER (trusted = 0) AS false_positive_rate,
    avg(1 - flagged) FILTER (trusted = 1) AS false_negative_rate,
    avg(trusted) FILTER (flagged = 1) AS "precision",
    avg((score - trusted) ^ 2) AS brier
FROM scores
GROUP BY model_name, week_start, borrower_group
