-- Per model, the holdout rows nearest three score percentiles and nearest the threshold on either side.
WITH
scores AS (FROM ({{logged_scores}}) WHERE period = 'holdout' AND score IS NOT NULL),
cases AS (
    SELECT
        model_name,
        unnest(['low_risk', 'typical_risk', 'high_risk', 'just_below', 'just_above']) AS case_name,
        unnest(quantile_cont(score, [0.1, 0.5, 0.9]) || [0.175141, 0.175141]) AS target_score
    FROM scores
    GROUP BY model_name
),
nearest AS (
    FROM cases JOIN scores USING (model_name)
    WHERE case_name <> if(score < 0.175141, 'just_above', 'just_below')
    QUALIFY abs(score - target_score) <= min(abs(score - target_score)) OVER (PARTITION BY model_name, case_name) + 1e-12
)
SELECT
    model_name, case_name, target_score, score_id, score, delinquent_5d,
    if(score < 0.175141, 'increase', 'decrease') AS search_direction
FROM nearest
QUALIFY score_id = min(score_id) OVER (PARTITION BY model_name, case_name)
