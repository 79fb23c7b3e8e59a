-- Whether each source column but the customer splits the raw loans into more than one group.
WITH loans AS (FROM loans_raw),
groups AS (
    SELECT 'pcircle' AS column_name, nullif(count(pcircle), 0) AS size FROM loans GROUP BY pcircle
    UNION ALL SELECT 'label', nullif(count(label), 0) FROM loans GROUP BY label
    UNION ALL SELECT 'pdate', nullif(count(pdate), 0) FROM loans GROUP BY pdate
    UNION ALL SELECT field, nullif(count(value), 0) FROM ({{numeric_cells}}) GROUP BY field, value
)
SELECT
    column_name,
    count(size) AS distinct_values,
    min(size) AS smallest_group_rows,
    max(size) / sum(size) AS largest_group_share,
    count(size) > 1 AS usable
FROM groups
GROUP BY column_name
