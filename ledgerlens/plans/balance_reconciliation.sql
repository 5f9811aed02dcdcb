WITH computed AS (
    SELECT account_id, SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) AS balance FROM txns GROUP BY account_id
)
SELECT a.id AS account_id, a.status, a.balance AS stored_balance,
       CAST(COALESCE(c.balance, 0) AS DECIMAL(38,2)) AS computed_balance,
       CAST(a.balance - COALESCE(c.balance, 0) AS DECIMAL(38,2)) AS difference
FROM accounts a LEFT JOIN computed c ON c.account_id = a.id
