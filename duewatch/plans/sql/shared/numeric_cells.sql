-- One row per measure of each row in loans, with a null value where it is missing.
SELECT source_row, field, if(isnan(value), NULL, value) AS value
FROM loans UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS({{measures}})))
