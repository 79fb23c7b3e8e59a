-- Each holdout loan rescored with one known feature at a time replaced by its fill value.
WITH
cells AS (FROM ({{feature_cells}}) JOIN ({{deployed_inputs}}) USING (feature) WHERE {{period}} = 'holdout'),
changes AS (SELECT row_id * 100 + position AS id, * FROM cells WHERE value IS NOT NULL),
to_score AS (
    PIVOT (
        SELECT id, cells.feature, if(cells.feature = changes.feature, cells.fill_value, cells.value) AS value
        FROM changes JOIN cells USING (row_id)
    ) ON feature IN ({{scoring_features}}) USING first(value)
)
SELECT
    row_id, feature, value AS original_value, fill_value AS reference_value,
    baseline_risk, reference_risk, baseline_risk - reference_risk AS risk_change
FROM changes
JOIN (SELECT id, score AS reference_risk FROM ({{deployed_scores}})) USING (id)
JOIN (SELECT row_id, score AS baseline_risk FROM ({{scored_features}})) USING (row_id)
