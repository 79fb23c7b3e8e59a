-- The role of each past and each newly labelled loan in a retraining.
WITH
loans AS (
    SELECT 'base' AS origin, row_id AS record_id, pdate, delinquent_5d, false AS validates
    FROM loan_features WHERE pdate <= '2016-07-13'
    UNION ALL
    SELECT 'new', *, row_number() OVER (ORDER BY pdate, loan_id) > count(*) OVER () * 7 // 10
    FROM (SELECT DISTINCT loan_id, pdate, delinquent_5d FROM new_loans WHERE delinquent_5d IS NOT NULL)
),
last_dates AS (SELECT DISTINCT pdate FROM loans WHERE NOT validates ORDER BY pdate DESC LIMIT 7)
SELECT
    * EXCLUDE (validates),
    CASE WHEN validates THEN 'validation' WHEN pdate IN (FROM last_dates) THEN 'calibration' ELSE 'train' END AS role
FROM loans
