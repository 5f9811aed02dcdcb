SELECT account_id, COUNT(*) AS tx_count, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM txns GROUP BY account_id HAVING COUNT(*) > 10 AND SUM(amount) > 50000
