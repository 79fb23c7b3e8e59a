-- The second gate over the model-ready table.
WITH loans AS (FROM loan_features)
FROM ({{model_ready_rules}})
