-- The score log with missing scores as nulls.
SELECT * REPLACE (if(isnan(score), NULL, score) AS score), delinquent_5d AS outcome, {{period}} AS period
FROM score_log
