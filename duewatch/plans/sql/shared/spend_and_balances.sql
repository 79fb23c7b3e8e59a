-- The model-ready loans' date, target and history, with their spend and balances null where missing.
SELECT
    pdate, delinquent_5d, prior_tx_count, is_repeat_customer,
    if(isnan(COLUMNS('daily_decr..|rental..')), NULL, COLUMNS('daily_decr..|rental..')) AS "\0"
FROM loan_features
