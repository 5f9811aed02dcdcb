WITH monthly AS (
    SELECT c.id AS company_id, c.name, date_trunc('month', t.created_at) AS month,
           CAST(SUM(CASE WHEN t.type = 'credit' THEN t.amount ELSE -t.amount END) AS DECIMAL(38,2)) AS balance
    FROM txns t JOIN accounts a ON t.account_id = a.id JOIN companies c ON a.company_id = c.id
    GROUP BY c.id, c.name, date_trunc('month', t.created_at)
)
SELECT company_id, name, month, balance,
       CAST(LAG(balance) OVER (PARTITION BY company_id ORDER BY month ASC NULLS LAST) AS DECIMAL(38,2)) AS previous_balance,
       CAST(balance - LAG(balance) OVER (PARTITION BY company_id ORDER BY month ASC NULLS LAST) AS DECIMAL(38,2)) AS change
FROM monthly
