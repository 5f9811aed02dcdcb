SELECT u.id AS user_id, u.name, u.email, COUNT(*) AS pending_count,
       CAST(SUM(i.amount) AS DECIMAL(38,2)) AS pending_total, MIN(i.created_at) AS oldest_pending
FROM invoices i JOIN users u ON i.user_id = u.id
WHERE i.status = 'pending' AND i.created_at < TIMESTAMP '2026-03-02 00:00:00'
GROUP BY u.id, u.name, u.email
ORDER BY pending_total DESC NULLS FIRST
