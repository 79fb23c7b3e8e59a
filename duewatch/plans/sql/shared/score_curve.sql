-- Per grp and distinct score of labelled (grp, score, outcome): the rows at, and at or above, that score.
SELECT
    grp, score,
    count(*) AS tied,
    sum(outcome)::BIGINT AS hits,
    sum(hits) OVER (PARTITION BY grp ORDER BY score DESC)::BIGINT AS tp,
    sum(tied - hits) OVER (PARTITION BY grp ORDER BY score DESC)::BIGINT AS fp,
    sum(hits) OVER (PARTITION BY grp)::BIGINT AS positives,
    sum(tied - hits) OVER (PARTITION BY grp)::BIGINT AS negatives
FROM labelled
GROUP BY grp, score
