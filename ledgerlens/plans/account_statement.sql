SELECT account_id, id, created_at, type, amount,
       CAST(COALESCE(SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) OVER (
           PARTITION BY account_id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST, type ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,2)) AS running_balance
FROM txns
WHERE account_id IS NOT NULL
