-- Per grp of pairs (grp, x, y): the complete pairs and the correlation of their average ranks.
SELECT grp, count(*) AS pair_rows, nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS spearman
FROM (
    SELECT
        grp,
        rank() OVER (PARTITION BY grp ORDER BY x) + (count(*) OVER (PARTITION BY grp, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY grp ORDER BY y) + (count(*) OVER (PARTITION BY grp, y) - 1) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
GROUP BY grp
