-- The diagnostic rules over the untouched extract, taking its column order as given.
WITH loans AS (FROM loans_raw), cells AS ({{numeric_cells}})
SELECT *, violations = 0 AS success
FROM (
    {{source_rules}}
    UNION ALL
    SELECT 'not_null', field, count(*), count(*) - count(value) FROM cells WHERE field LIKE 'cnt%' GROUP BY field
    UNION ALL
    SELECT 'integer', field, count(*), count(*) FILTER (value IS NULL OR value <> floor(value))
    FROM cells WHERE field LIKE 'cnt%' GROUP BY field
)
