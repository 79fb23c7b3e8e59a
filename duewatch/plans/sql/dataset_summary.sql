-- What enters the model-ready table, what is left out, and what is missing in it.
WITH cleaned AS ({{clean_interim}}), usable AS ({{usable_loans}}), ready AS ({{model_dataset}})
SELECT 'input_rows' AS item, count(*)::DOUBLE AS amount FROM cleaned
UNION ALL SELECT 'pcircle_values', count(DISTINCT pcircle) FROM cleaned
UNION ALL SELECT 'unusable_rows', count(*) FROM cleaned ANTI JOIN usable USING (source_row)
UNION ALL SELECT 'post_cutoff_rows', count(*) FROM usable WHERE pdate > '2016-07-23'
UNION ALL SELECT 'post_cutoff_label_values', count(DISTINCT label) FROM usable WHERE pdate > '2016-07-23'
UNION ALL SELECT 'output_rows', count(*) FROM ready
UNION ALL SELECT 'delinquent_count', count(*) FROM ready WHERE delinquent_5d = 1
UNION ALL SELECT 'delinquent_rate', avg(delinquent_5d) FROM ready
UNION ALL SELECT 'repeat_customer_count', count(*) FROM ready WHERE is_repeat_customer = 1
UNION ALL
SELECT 'missing:' || feature, count(*) - count(value)
FROM ready UNPIVOT INCLUDE NULLS (value FOR feature IN ({{predictors}}))
GROUP BY feature
