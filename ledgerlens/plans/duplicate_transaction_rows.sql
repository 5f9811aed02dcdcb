WITH groups AS (
    SELECT account_id, amount, CAST(created_at AS DATE) AS day, COUNT(*) AS repetitions
    FROM txns GROUP BY account_id, amount, CAST(created_at AS DATE) HAVING COUNT(*) >= 2
)
SELECT t.id, t.account_id, t.amount, t.type, t.created_at, g.repetitions
FROM txns t JOIN groups g
  ON t.account_id IS NOT DISTINCT FROM g.account_id AND t.amount IS NOT DISTINCT FROM g.amount
 AND CAST(t.created_at AS DATE) IS NOT DISTINCT FROM g.day
