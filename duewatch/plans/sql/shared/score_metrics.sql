-- Ranking, calibration and classification metrics per grp of labelled (grp, score, outcome).
WITH
ranked AS (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score) + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS place
    FROM labelled
),
totals AS (
    SELECT
        grp,
        count(*) AS row_count,
        sum(outcome)::BIGINT AS delinquent_rows,
        avg(outcome) AS observed_rate,
        avg(score) AS mean_score,
        (sum(place * outcome) - delinquent_rows * (delinquent_rows + 1) / 2)
            / nullif(delinquent_rows * (row_count - delinquent_rows), 0) AS roc_auc,
        avg((score - outcome) ^ 2) AS brier,
        count(*) FILTER (score >= 0.175141) AS flagged,
        count(*) FILTER (score >= 0.175141 AND outcome = 1) AS caught
    FROM ranked
    GROUP BY grp
),
from_the_top AS (
    SELECT
        grp,
        sum(hits / nullif(positives, 0) * tp / (tp + fp)) FILTER (negatives > 0) AS average_precision,
        sum(hits / nullif(positives, 0) / tied
            * greatest(0, least(tied, (positives + negatives + 4) // 5 - (tp + fp - tied)))) AS top20_capture
    FROM ({{score_curve}})
    GROUP BY grp
),
bins AS (
    SELECT grp, count(*) AS size, abs(avg(outcome) - avg(score)) AS gap
    FROM labelled
    GROUP BY grp, len(list_filter(range(1, 10), lambda i: score >= i * 0.1::DOUBLE))
)
SELECT
    grp, row_count, observed_rate, mean_score, roc_auc, average_precision, brier, ece, top20_capture,
    caught / greatest(flagged, 1) AS "precision",
    caught / greatest(delinquent_rows, 1) AS recall,
    2 * caught / greatest(flagged + delinquent_rows, 1) AS f1
FROM totals
JOIN from_the_top USING (grp)
JOIN (SELECT grp, sum(size * gap) / sum(size) AS ece FROM bins GROUP BY grp) USING (grp)
