SELECT account_id, amount, CAST(created_at AS DATE) AS day, COUNT(*) AS repetitions
FROM txns
GROUP BY account_id, amount, CAST(created_at AS DATE)
HAVING COUNT(*) >= 2
ORDER BY repetitions DESC
