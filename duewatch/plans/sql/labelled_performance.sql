-- Each model's metrics in the periods whose outcomes are trusted.
WITH labelled AS (
    SELECT {model_name: model_name, period: period} AS grp, score, outcome FROM ({{labelled_scores}}) WHERE period <> 'late'
)
SELECT grp.*, * EXCLUDE (grp) FROM ({{score_metrics}})
