-- The deployed model's workload, precision and recall on the holdout at thresholds from 5% to 40%.
WITH counts AS (
    SELECT
        threshold_pct::INT AS threshold_pct,
        count(score) AS loans,
        count(*) FILTER (delinquent_5d = 1) AS delinquent,
        count(*) FILTER (score >= threshold_pct / 100) AS flagged_rows,
        count(*) FILTER (score >= threshold_pct / 100 AND delinquent_5d = 1) AS caught
    FROM range(5, 41) AS thresholds (threshold_pct)
    LEFT JOIN ({{scored_features}}) ON {{period}} = 'holdout'
    GROUP BY ALL
)
SELECT
    threshold_pct, flagged_rows,
    flagged_rows / greatest(loans, 1) AS flagged_rate,
    caught / greatest(flagged_rows, 1) AS "precision",
    caught / greatest(delinquent, 1) AS recall,
    2 * caught / greatest(flagged_rows + delinquent, 1) AS f1,
    threshold_pct = round(100 * 0.175141) AS nearest_operating
FROM counts
