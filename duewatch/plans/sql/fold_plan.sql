-- The loans in every role of every calendar, expanding and calibrated fold.
WITH
development_folds (fold, first_day, last_day) AS (
    VALUES
        ('late_june', DATE '2016-06-14', DATE '2016-06-23'),
        ('turn_of_month', DATE '2016-06-24', DATE '2016-07-03'),
        ('early_july', DATE '2016-07-04', DATE '2016-07-13')
),
parts AS (
    SELECT 'calendar' AS scheme, 'evaluate' AS role, * FROM ({{calendar_folds}})
    UNION ALL SELECT unnest(['expanding', 'calibrated']), 'evaluate', * FROM development_folds
    UNION ALL SELECT 'expanding', 'train', fold, DATE '-infinity', first_day - 1 FROM development_folds
    UNION ALL SELECT 'calibrated', 'calibrate', fold, first_day - 7, first_day - 1 FROM development_folds
    UNION ALL SELECT 'calibrated', 'train', fold, DATE '-infinity', first_day - 8 FROM development_folds
)
SELECT
    scheme, fold, role,
    count(row_id) AS row_count,
    count(*) FILTER (delinquent_5d = 1) AS delinquent_rows,
    min(pdate) AS start_date,
    max(pdate) AS end_date,
    avg(delinquent_5d) AS delinquency_rate,
    avg(is_repeat_customer) AS repeat_share,
    count(DISTINCT delinquent_5d) = 2 AS has_both_classes
FROM parts LEFT JOIN loan_features ON pdate BETWEEN first_day AND last_day
GROUP BY ALL
