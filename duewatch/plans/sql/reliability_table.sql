-- Mean score against delinquency rate in each tenth of the score range.
SELECT
    model_name, period,
    len(list_filter(range(1, 10), lambda i: score >= i * 0.1::DOUBLE))::INT AS bin,
    count(*) AS row_count,
    avg(score) AS mean_score,
    avg(outcome) AS observed_rate,
    avg(score - outcome) AS gap
FROM ({{labelled_scores}})
WHERE period <> 'late'
GROUP BY ALL
