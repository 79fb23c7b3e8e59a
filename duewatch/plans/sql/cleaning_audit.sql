-- One row per blanked cell and per removed copy.
WITH loans AS (FROM loans_raw)
SELECT
    source_row, field, value AS original_value, {{cleaning_rule}} AS rule_triggered, 'set_to_missing' AS treatment_applied
FROM ({{numeric_cells}})
WHERE rule_triggered IS NOT NULL
UNION ALL
SELECT source_row, '__row__', NULL, 'exact_duplicate', 'remove_duplicate_copy'
FROM loans_raw ANTI JOIN ({{clean_interim}}) USING (source_row)
