SELECT u.name, a.number, t.amount
FROM users u JOIN accounts a ON u.id = a.user_id JOIN txns t ON a.id = t.account_id
WHERE t.created_at >= TIMESTAMP '2026-01-01 00:00:00'
