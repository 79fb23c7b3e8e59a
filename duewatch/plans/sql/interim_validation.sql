-- The first gate over all cleaned loans.
WITH loans AS ({{clean_interim}})
FROM ({{interim_rules}})
