-- The source predictors, followed by the two that describe a customer's history.
{{source_predictors}}, prior_tx_count, is_repeat_customer
