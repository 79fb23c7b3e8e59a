-- Each model's best threshold on the development folds, and its confusion counts on the holdout.
WITH
scores AS (SELECT model_name AS grp, * FROM ({{labelled_scores}})),
labelled AS (FROM scores WHERE pdate BETWEEN '2016-06-14' AND '2016-07-13'),
chosen AS (
    SELECT
        grp, score AS threshold,
        tp / (tp + fp) AS "precision",
        tp / greatest(positives, 1) AS recall,
        2 * tp / (tp + fp + positives) AS f1,
        "precision" >= 0.45 AND recall >= 0.50 AS on_target
    FROM ({{score_curve}})
    QUALIFY row_number() OVER (
        PARTITION BY grp ORDER BY on_target DESC, f1 DESC, if(on_target, 0, recall) DESC, "precision" DESC, threshold DESC
    ) = 1
)
SELECT
    grp AS model_name, threshold,
    if(on_target, 'precision_recall_target_met', 'fallback_max_f1') AS rule_status,
    "precision", recall, f1,
    count(*) FILTER (score >= threshold AND outcome = 1) AS holdout_tp,
    count(*) FILTER (score >= threshold AND outcome = 0) AS holdout_fp,
    count(*) FILTER (score < threshold AND outcome = 1) AS holdout_fn,
    count(*) FILTER (score < threshold AND outcome = 0) AS holdout_tn
FROM chosen LEFT JOIN (FROM scores WHERE period = 'holdout') USING (grp)
GROUP BY ALL
