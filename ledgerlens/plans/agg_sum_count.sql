SELECT account_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total, COUNT(*) AS row_count, COUNT(amount) AS amount_count
FROM txns GROUP BY account_id
