WITH balances AS (
    SELECT account_id, CAST(SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) AS DECIMAL(38,2)) AS balance
    FROM txns GROUP BY account_id
)
SELECT a.id AS account_id, a.name, b.balance
FROM accounts a JOIN balances b ON b.account_id = a.id
WHERE a.status = 'active' AND b.balance < 0
ORDER BY b.balance
