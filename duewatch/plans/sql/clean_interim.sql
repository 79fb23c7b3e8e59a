-- The raw loans with invalid cells blanked and only the first of each set of copies.
WITH
numbers AS (
    SELECT
        source_row, label, msisdn,
        if(isnan(COLUMNS({{measures}})), NULL, COLUMNS({{measures}})) AS "\0",
        pcircle, pdate
    FROM loans_raw
),
blanked AS (
    SELECT * REPLACE (
        if(aon >= 0 AND aon < 500000, aon, NULL) AS aon,
        if(last_rech_date_ma >= 0 AND last_rech_date_ma < 500000, last_rech_date_ma, NULL) AS last_rech_date_ma,
        if(last_rech_date_da >= 0 AND last_rech_date_da < 500000, last_rech_date_da, NULL) AS last_rech_date_da,
        if(fr_ma_rech30 < 500000, fr_ma_rech30, NULL) AS fr_ma_rech30,
        if(fr_da_rech30 < 500000, fr_da_rech30, NULL) AS fr_da_rech30,
        if(abs(cnt_da_rech30 - round(cnt_da_rech30)) <= 1e-12, round(cnt_da_rech30)::BIGINT, NULL) AS cnt_da_rech30,
        if(abs(cnt_loans90 - round(cnt_loans90)) <= 1e-12, round(cnt_loans90)::BIGINT, NULL) AS cnt_loans90
    )
    FROM numbers
)
SELECT min(source_row) AS source_row, * EXCLUDE (source_row) FROM blanked GROUP BY ALL
