-- The totals of the cleaning audit, with a zero for each rule that changed nothing.
WITH
audit AS ({{cleaning_audit}}),
rules AS (
    SELECT unnest(['aon', 'last_rech_date_ma', 'last_rech_date_da']) AS field, 'negative_duration' AS rule_triggered
    UNION ALL
    SELECT
        unnest(['aon', 'last_rech_date_ma', 'last_rech_date_da', 'fr_ma_rech30', 'fr_da_rech30']),
        'separated_contamination_regime'
    UNION ALL SELECT unnest(['cnt_da_rech30', 'cnt_loans90']), 'fractional_count'
)
SELECT field || ':' || rule_triggered AS item, count(source_row) AS total
FROM rules LEFT JOIN audit USING (field, rule_triggered)
GROUP BY ALL
UNION ALL SELECT 'changed_cells', count(*) FROM audit WHERE field <> '__row__'
UNION ALL SELECT 'exact_duplicate:removed', count(*) FROM audit WHERE field = '__row__'
UNION ALL SELECT 'input_rows', count(*) FROM loans_raw
UNION ALL SELECT 'output_rows', count(*) FROM ({{clean_interim}})
