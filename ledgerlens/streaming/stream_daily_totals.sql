SELECT account_id, CAST(created_at AS DATE) AS day, COUNT(*) AS tx_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total
FROM txns WHERE account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY account_id, CAST(created_at AS DATE)
