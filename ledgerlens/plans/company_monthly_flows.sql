SELECT c.id AS company_id, c.name, date_trunc('month', t.created_at) AS month,
       CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.type = 'credit'), 0) AS DECIMAL(38,2)) AS credits,
       CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.type = 'debit'), 0) AS DECIMAL(38,2)) AS debits,
       COUNT(*) AS tx_count
FROM txns t JOIN accounts a ON t.account_id = a.id JOIN companies c ON a.company_id = c.id
GROUP BY c.id, c.name, date_trunc('month', t.created_at)
