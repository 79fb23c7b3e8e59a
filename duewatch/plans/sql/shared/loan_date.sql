-- The text in pdate as a date, or null if it is not readable.
CASE
    WHEN regexp_full_match(trim(pdate, ' '), '\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}')
        THEN try_strptime(trim(pdate, ' '), ['%d-%m-%Y', '%d/%m/%Y'])::DATE
    WHEN regexp_full_match(trim(pdate, ' '), '\d{4}-\d\d-\d\d')
        THEN try_strptime(trim(pdate, ' '), '%Y-%m-%d')::DATE
END
