-- The ledger once every file has landed: what became of each file's lines.
WITH
loans AS (SELECT *, coalesce(msisdn NOTNULL AND pdate NOTNULL AND label IN (0, 1), false) AS accepted FROM ({{csv_ingest}})),
blanked AS (SELECT source_row, count({{cleaning_rule}}) AS cells FROM ({{numeric_cells}}) GROUP BY source_row),
files AS (
    SELECT
        file_name,
        string_split(replace(regexp_extract(ltrim(content, chr(65279)), '[^\r\n]+'), '"', ''), ',')
            = (SELECT list(column_name)[2:] FROM (DESCRIBE loans_raw)) AS header_ok
    FROM loan_files
)
SELECT
    file_name, header_ok,
    count(line_no) AS data_lines,
    count(*) FILTER (status <> 'ok') AS rejected_lines,
    count(*) FILTER (status = 'ok' AND NOT accepted) AS quarantined_rows,
    count(*) FILTER (accepted) AS accepted_rows,
    coalesce(sum(cells) FILTER (accepted), 0)::BIGINT AS blanked_cells
FROM files LEFT JOIN loans USING (file_name) LEFT JOIN blanked USING (source_row)
GROUP BY ALL
