-- New customers and visible history per day, and their trends over the extract.
WITH
loans AS (
    SELECT msisdn, pdate, pdate - min(pdate) OVER (PARTITION BY msisdn) AS history
    FROM ({{usable_loans}})
    WHERE pdate <= '2016-07-23'
),
days AS (
    SELECT
        pdate,
        (pdate - min(pdate) OVER ())::INT AS days_since_start,
        count(*) AS records,
        count(DISTINCT msisdn) AS unique_customers,
        count(*) FILTER (history = 0) / count(*) AS new_share,
        sum(history) / count(*) AS history_days_mean,
        median(history) AS history_days_median
    FROM loans
    GROUP BY pdate
),
pairs AS (SELECT grp, days_since_start AS x, y FROM days UNPIVOT (y FOR grp IN (new_share, history_days_mean))),
trends AS (FROM ({{rank_correlation}}) WHERE pair_rows >= 3)
SELECT
    *,
    (SELECT spearman FROM trends WHERE grp = 'new_share') AS new_share_trend,
    (SELECT spearman FROM trends WHERE grp = 'history_days_mean') AS history_trend
FROM days
