-- The inputs of the selected model, in scoring order.
cnt_ma_rech90, daily_decr30, last_rech_date_ma, sumamnt_ma_rech90, aon, last_rech_amt_ma,
daily_decr90, sumamnt_ma_rech30, medianamnt_ma_rech30, medianmarechprebal90, rental30, cnt_ma_rech30
