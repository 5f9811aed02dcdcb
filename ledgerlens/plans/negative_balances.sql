SELECT account_id, CAST(SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) AS DECIMAL(38,2)) AS balance
FROM txns
GROUP BY account_id
HAVING SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) < 0
