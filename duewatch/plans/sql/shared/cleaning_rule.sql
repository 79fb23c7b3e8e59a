-- The rule that blanks a cell, given its field and its non-missing value.
CASE
    WHEN field IN ('aon', 'last_rech_date_ma', 'last_rech_date_da') AND value < 0
        THEN 'negative_duration'
    WHEN field IN ('aon', 'last_rech_date_ma', 'last_rech_date_da', 'fr_ma_rech30', 'fr_da_rech30') AND value >= 500000
        THEN 'separated_contamination_regime'
    WHEN field IN ('cnt_da_rech30', 'cnt_loans90') AND abs(value - round(value)) > 1e-12
        THEN 'fractional_count'
END
