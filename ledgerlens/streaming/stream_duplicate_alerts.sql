SELECT account_id, amount, CAST(created_at AS DATE) AS day, COUNT(*) AS repetitions
FROM txns WHERE account_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
GROUP BY account_id, amount, CAST(created_at AS DATE)
HAVING COUNT(*) >= 2
