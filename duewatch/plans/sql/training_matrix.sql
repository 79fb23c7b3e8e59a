-- Filled and standardised features and class weights, all learned from the development loans.
WITH
cells AS (SELECT *, {{period}} AS period FROM ({{feature_cells}}) WHERE pdate <= '2016-07-23'),
filled AS (
    SELECT *, coalesce(value, median(value) FILTER (period = 'development') OVER (PARTITION BY feature), 0) AS x FROM cells
),
scales AS (SELECT feature, avg(x) AS centre, stddev_pop(x) AS deviation FROM filled WHERE period = 'development' GROUP BY ALL),
standardised AS (
    PIVOT (FROM filled JOIN scales USING (feature)) ON feature IN ({{scoring_features}})
    USING first(if(deviation > 0, (x - centre) / deviation, 0))
    GROUP BY row_id, period, delinquent_5d
)
SELECT
    *,
    CASE period
        WHEN 'development' THEN count(*) OVER (PARTITION BY period) / (2 * count(*) OVER (PARTITION BY period, delinquent_5d))
    END AS class_weight
FROM standardised
