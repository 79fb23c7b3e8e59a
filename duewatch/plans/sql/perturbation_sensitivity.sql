-- How holdout scores change when an influential feature moves by a tenth of its training spread.
WITH
cells AS (
    SELECT row_id, pdate, feature, coalesce(value, fill_value) AS value
    FROM ({{feature_cells}}) JOIN ({{deployed_inputs}}) USING (feature)
),
moves AS (
    SELECT
        feature AS moved, direction,
        sign * 0.1::DOUBLE * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS delta,
        min(value) AS lowest, max(value) AS highest,
        row_number() OVER (ORDER BY feature, direction) AS move
    FROM cells, (VALUES ('increase', 1), ('decrease', -1)) AS directions (direction, sign)
    WHERE pdate <= '2016-07-06'
        AND feature IN ('cnt_ma_rech90', 'sumamnt_ma_rech90', 'sumamnt_ma_rech30', 'cnt_ma_rech30', 'daily_decr30')
    GROUP BY feature, direction, sign
),
to_score AS (
    PIVOT (
        SELECT row_id * 100 + move AS id, feature, if(feature = moved, least(greatest(value + delta, lowest), highest), value) AS value
        FROM cells, moves
        WHERE {{period}} = 'holdout'
    ) ON feature IN ({{scoring_features}}) USING first(value)
),
changes AS (
    SELECT later.id % 100 AS move, later.score - earlier.score AS change
    FROM ({{deployed_scores}}) AS later JOIN ({{scored_features}}) AS earlier ON earlier.row_id = later.id // 100
)
SELECT
    moved AS feature, direction, delta,
    count(*) AS row_count,
    avg(change) AS mean_change,
    median(change) AS median_change,
    median(abs(change)) AS median_abs_change,
    quantile_cont(abs(change), 0.95) AS p95_abs_change,
    max(abs(change)) AS max_abs_change,
    avg((abs(change) >= 0.05)::INT) AS share_ge_5pp,
    avg((abs(change) >= 0.10)::INT) AS share_ge_10pp
FROM changes JOIN moves USING (move)
GROUP BY ALL
