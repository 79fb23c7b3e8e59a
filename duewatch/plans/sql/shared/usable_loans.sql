-- The cleaned loans that have a customer, a readable date and a valid label.
SELECT *, 1 - label AS delinquent_5d
FROM (SELECT * REPLACE ({{loan_date}} AS pdate) FROM ({{clean_interim}}))
WHERE msisdn IS NOT NULL AND pdate IS NOT NULL AND label IN (0, 1)
