WITH paid AS (SELECT invoice_id, SUM(amount) AS paid, COUNT(*) AS n FROM payments GROUP BY invoice_id)
SELECT i.id AS invoice_id, i.user_id, i.status, i.amount,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(i.amount - COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS outstanding,
       COALESCE(p.n, 0) AS payment_count
FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
