-- The answers once all requests have arrived.
SELECT * EXCLUDE (model_name)
FROM (SELECT DISTINCT request_id, received_at FROM score_requests) JOIN ({{request_scoring}}) USING (request_id)
