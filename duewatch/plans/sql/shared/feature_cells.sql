-- One row per model-ready loan and predictor, with a null value where it is missing.
SELECT row_id, pdate, delinquent_5d, feature, if(isnan(value), NULL, value) AS value
FROM loan_features UNPIVOT INCLUDE NULLS (value FOR feature IN ({{predictors}}))
