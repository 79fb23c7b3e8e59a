-- The six stages of preparation, of which those after a failed gate are skipped.
WITH
gates AS (
    SELECT gate, max(checked) AS row_count, count(*) FILTER (NOT success)::INT AS failed_rules
    FROM (
        SELECT 1 AS gate, * FROM ({{raw_validation}})
        UNION ALL SELECT 3, * FROM (WITH loans AS (
            FROM ({{clean_interim}}) SEMI JOIN ({{usable_loans}}) USING (source_row)
        ) FROM ({{interim_rules}}))
        UNION ALL SELECT 5, * FROM (WITH loans AS ({{model_dataset}}) FROM ({{model_ready_rules}}))
    )
    GROUP BY gate
),
stages (stage_no, stage, reads, writes) AS (
    VALUES
        (1, 'raw_validation', 1, 1), (2, 'clean_interim', 1, 3), (3, 'interim_validation', 3, 3),
        (4, 'model_dataset', 3, 5), (5, 'processed_validation', 5, 5), (6, 'representation_check', 5, 5)
),
reached AS (
    SELECT
        stage_no,
        CASE
            WHEN own.gate IS NULL THEN 'completed'
            WHEN own.failed_rules = 0 THEN 'passed'
            ELSE if(stage_no = 1, 'diagnostic_findings', 'failed')
        END AS status,
        source.row_count AS rows_in,
        result.row_count AS rows_out,
        own.failed_rules
    FROM stages
    JOIN gates AS source ON source.gate = reads
    JOIN gates AS result ON result.gate = writes
    LEFT JOIN gates AS own ON own.gate = stage_no
    WHERE stage_no <= ALL (SELECT gate FROM gates WHERE gate > 1 AND failed_rules > 0)
)
SELECT stage_no, stage, coalesce(status, 'skipped') AS status, rows_in, rows_out, failed_rules
FROM stages LEFT JOIN reached USING (stage_no)
