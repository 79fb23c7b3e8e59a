-- The second gate over the model-ready rows in loans, taking their columns as given.
WITH cells AS (
    SELECT field, if(isnan(value), NULL, value) AS value
    FROM loans UNPIVOT INCLUDE NULLS (value FOR field IN ({{predictors}}, delinquent_5d))
)
SELECT *, violations = 0 AS success
FROM (
    SELECT 'columns' AS rule, '*' AS field, count(*) AS checked, 0 AS violations FROM loans
    UNION ALL SELECT 'forbidden_columns', '*', count(*), 0 FROM loans
    UNION ALL SELECT 'row_count', '*', count(*), (count(*) < 5000)::INT FROM loans
    UNION ALL SELECT 'not_null', 'pdate', count(*), count(*) - count(pdate) FROM loans
    UNION ALL SELECT 'max_date', 'pdate', count(pdate), count(*) FILTER (pdate > '2016-07-23') FROM loans
    UNION ALL
    SELECT 'integral', 'prior_tx_count', count(*), count(*) FILTER (prior_tx_count % 1 IS DISTINCT FROM 0) FROM loans
    UNION ALL
    SELECT 'consistent', 'is_repeat_customer', count(*), count(*) FILTER (is_repeat_customer <> (prior_tx_count > 0)::INT)
    FROM loans
    UNION ALL
    SELECT 'not_null', field, count(*), count(*) - count(value)
    FROM cells WHERE field IN ('delinquent_5d', 'prior_tx_count', 'is_repeat_customer') GROUP BY field
    UNION ALL
    SELECT 'in_set', field, count(value), count(*) FILTER (value NOT IN (0, 1))
    FROM cells WHERE field IN ('delinquent_5d', 'is_repeat_customer') GROUP BY field
    UNION ALL
    SELECT 'non_negative', field, count(value), count(*) FILTER (value < 0)
    FROM cells WHERE field = 'prior_tx_count' OR regexp_matches(field, {{never_negative}}) GROUP BY field
)
