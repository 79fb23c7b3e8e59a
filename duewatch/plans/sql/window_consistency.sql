-- Cleaned loans whose 30-day figure exceeds the 90-day one, or whose largest loan cannot be.
WITH
loans AS ({{clean_interim}}),
cells AS ({{numeric_cells}}),
largest AS (
    SELECT source_row, 'maxamnt_loans30' AS field, maxamnt_loans30 AS observed, cnt_loans30 AS c, amnt_loans30 AS a FROM loans
    UNION ALL SELECT source_row, 'maxamnt_loans90', maxamnt_loans90, cnt_loans90, amnt_loans90 FROM loans
)
SELECT shorter.source_row, shorter.field, 'window_order' AS rule, shorter.value AS observed, longer.value AS expected
FROM cells AS shorter
JOIN cells AS longer ON longer.source_row = shorter.source_row AND longer.field = replace(shorter.field, '30', '90')
WHERE regexp_full_match(shorter.field, '(cnt_.*|sumamnt_ma_rech|amnt_loans)30') AND shorter.value > longer.value
UNION ALL
SELECT
    source_row, field, 'max_loan', observed,
    CASE WHEN c = 0 AND a = 0 THEN 0 WHEN c > 0 AND a = 6 * c THEN 6 WHEN c > 0 AND a > 6 * c AND a <= 12 * c THEN 12 END
        AS expected
FROM largest
WHERE observed + c + a IS NOT NULL AND observed IS DISTINCT FROM expected
