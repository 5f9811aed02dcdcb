SELECT account_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total, COUNT(*) AS tx_count
FROM txns GROUP BY account_id HAVING SUM(amount) > 10000
