-- Every operating point of each model on its trusted, labelled scores.
WITH labelled AS (SELECT model_name AS grp, score, outcome FROM ({{labelled_scores}}) WHERE period <> 'late')
SELECT
    grp AS model_name, score AS threshold, tp, fp,
    tp / nullif(positives, 0) AS recall,
    fp / nullif(negatives, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision",
    2 * tp / (tp + fp + positives) AS f1
FROM ({{score_curve}})
