-- Each model's holdout metrics overall and per quartile of tenure and of top-up activity.
WITH
scores AS (FROM ({{labelled_scores}}) WHERE period = 'holdout'),
cells AS (FROM scores UNPIVOT (value FOR segment_by IN (aon, cnt_ma_rech90)) WHERE NOT isnan(value)),
edges AS (
    SELECT model_name, segment_by, list_sort(list_distinct(quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]))) AS edges
    FROM cells
    GROUP BY ALL
),
banded AS (
    SELECT
        model_name, score, outcome, segment_by,
        greatest(1, len(list_filter(edges, lambda edge: edge < value)))::INT AS band,
        edges[band] AS lower_edge,
        edges[least(band + 1, len(edges))] AS upper_edge
    FROM cells JOIN edges USING (model_name, segment_by)
    UNION ALL SELECT model_name, score, outcome, 'overall', 0, NULL, NULL FROM scores
),
labelled AS (SELECT struct_pack(model_name, segment_by, band, lower_edge, upper_edge) AS grp, score, outcome FROM banded)
SELECT
    grp.*, row_count, observed_rate, mean_score, roc_auc, average_precision, brier, ece, top20_capture,
    max(roc_auc) FILTER (grp.band > 0) OVER same_model - min(roc_auc) FILTER (grp.band > 0) OVER same_model AS auc_spread
FROM ({{score_metrics}})
WINDOW same_model AS (PARTITION BY grp.model_name)
