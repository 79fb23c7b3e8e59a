-- The rules that raw and cleaned loans share. Reads loans and its numeric cells (field, value).
SELECT 'columns' AS rule, '*' AS field, count(*) AS checked, 0 AS violations FROM loans
UNION ALL SELECT 'row_count', '*', count(*), (count(*) < 5000)::INT FROM loans
UNION ALL SELECT 'not_null', 'msisdn', count(*), count(*) - count(msisdn) FROM loans
UNION ALL SELECT 'not_null', 'pdate', count(*), count(*) - count({{loan_date}}) FROM loans
UNION ALL SELECT 'not_null', 'label', count(*), count(*) - count(label) FROM loans
UNION ALL SELECT 'in_set', 'label', count(label), count(*) FILTER (label NOT IN (0, 1)) FROM loans
UNION ALL
SELECT 'non_negative', field, count(value), count(*) FILTER (value < 0)
FROM cells WHERE regexp_matches(field, {{never_negative}}) GROUP BY field
