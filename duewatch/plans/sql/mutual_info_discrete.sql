-- The information of each count or flag about delinquency per calendar fold, as H(x) + H(y) - H(x, y).
WITH cells AS (
    SELECT *, median(value) OVER (PARTITION BY fold, feature) AS fill_value, coalesce(value, fill_value, 0) AS category
    FROM ({{feature_cells}}) JOIN ({{calendar_folds}}) ON pdate BETWEEN first_day AND last_day
    WHERE feature LIKE 'cnt%' OR feature IN ('prior_tx_count', 'is_repeat_customer')
)
SELECT
    fold, feature, count(*) AS row_count, fill_value,
    greatest(0, ln(2) * (entropy(category) + entropy(delinquent_5d) - entropy(category || '/' || delinquent_5d)))
        AS mutual_information
FROM cells
GROUP BY fold, feature, fill_value
