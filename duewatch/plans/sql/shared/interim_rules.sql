-- The first gate over the cleaned rows in loans, taking their column order as given.
WITH cells AS ({{numeric_cells}})
SELECT *, violations = 0 AS success
FROM (
    {{source_rules}}
    UNION ALL
    SELECT 'integral', field, count(value), count(*) FILTER (value - floor(value) > 1e-12)
    FROM cells WHERE field LIKE 'cnt%' GROUP BY field
)
