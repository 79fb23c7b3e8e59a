-- The day by which four fifths of the model-ready loans have occurred.
SELECT pdate FROM loan_features
QUALIFY row_number() OVER (ORDER BY pdate) = greatest(1, count(*) OVER () * 4 // 5)
