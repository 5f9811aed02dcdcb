WITH days AS (
    SELECT invoice_id, created_at, SUM(amount) AS amount
    FROM payments WHERE amount IS NOT NULL AND created_at IS NOT NULL GROUP BY invoice_id, created_at
), sums AS (
    SELECT invoice_id, created_at, SUM(amount) OVER (PARTITION BY invoice_id ORDER BY created_at) AS total FROM days
), totals AS (
    SELECT invoice_id, SUM(amount) AS paid FROM payments GROUP BY invoice_id
)
SELECT i.id AS invoice_id, i.user_id, i.status, i.amount, CAST(COALESCE(t.paid, 0) AS DECIMAL(38,2)) AS paid,
       (SELECT MIN(s.created_at) FROM sums s WHERE s.invoice_id = i.id AND s.total >= i.amount) AS settled_at
FROM invoices i LEFT JOIN totals t ON t.invoice_id = i.id
