-- Every data line of the delivered files, with typed values if its header and width are right.
WITH
lines AS (
    SELECT file_name, unnest(kept) AS line, generate_subscripts(kept, 1) - 1 AS line_no
    FROM (
        SELECT file_name, list_filter(regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n'), lambda l: l <> '') AS kept
        FROM loan_files
    )
),
split AS (
    SELECT
        file_name, line_no,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda text: nullif(if(text LIKE '"%"', replace(text[2:-2], '""', '"'), text), '')
        ) AS fields
    FROM lines
),
header AS (SELECT list(column_name)[2:] AS names FROM (DESCRIBE loans_raw)),
judged AS (
    SELECT
        file_name, line_no,
        CASE
            WHEN first(fields) OVER (PARTITION BY file_name ORDER BY line_no) IS DISTINCT FROM names THEN 'bad_header'
            WHEN len(fields) <> len(names) THEN 'bad_width'
            ELSE 'ok'
        END AS status,
        names, fields
    FROM split, header
),
cells AS (
    SELECT file_name, line_no, status, unnest(names) AS name, unnest(if(status = 'ok', fields, [])) AS text
    FROM judged
    WHERE line_no > 0
),
texts AS (
    PIVOT cells ON name IN (
        label, msisdn, {{source_predictors}}, fr_ma_rech30, fr_ma_rech90, fr_da_rech30, fr_da_rech90,
        cnt_loans30, amnt_loans30, maxamnt_loans30, medianamnt_loans30,
        cnt_loans90, amnt_loans90, maxamnt_loans90, medianamnt_loans90, payback30, payback90, pcircle, pdate
    ) USING first(text)
)
SELECT
    file_name, line_no,
    row_number() OVER (ORDER BY file_name, line_no) AS source_row,
    status,
    try_cast(regexp_extract(label, '^ *[+-]?\d+ *$') AS INT) AS label,
    msisdn,
    try_cast(regexp_extract(COLUMNS({{measures}}), '^ *[+-]?[\d.]+([eE][+-]?\d+)? *$') AS DOUBLE) AS "\0",
    pcircle,
    {{loan_date}} AS pdate
FROM texts
