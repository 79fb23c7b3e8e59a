-- June against July by day of month, with each metric's rank correlation between the two.
WITH
days AS (
    FROM ({{daily_patterns}}) UNPIVOT INCLUDE NULLS (value FOR metric IN (
        delinquency_rate, repeat_customer_share, daily_decr30_median, daily_decr90_median, rental30_median, rental90_median
    ))
),
pairs AS (
    SELECT metric AS grp, day_of_month, june.value AS x, july.value AS y
    FROM days AS june JOIN days AS july USING (metric, day_of_month)
    WHERE june.month = '2016-06' AND july.month = '2016-07'
)
SELECT
    grp AS metric, day_of_month, x AS june_value, y AS july_value, y - x AS difference,
    if(pair_rows >= 3, spearman, NULL) AS spearman
FROM pairs LEFT JOIN ({{rank_correlation}}) USING (grp)
