WITH paid AS (SELECT invoice_id, SUM(amount) AS paid, COUNT(*) AS n FROM payments GROUP BY invoice_id),
balance AS (
    SELECT i.id AS invoice_id, i.user_id, i.status, i.amount,
           CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid,
           CAST(i.amount - COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS outstanding,
           COALESCE(p.n, 0) AS payment_count
    FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.id
), flagged AS (
    SELECT *, CASE WHEN status = 'paid' AND outstanding > 0 THEN 'paid_short'
                   WHEN status = 'pending' AND outstanding <= 0 AND payment_count > 0 THEN 'pending_settled'
                   WHEN status = 'cancelled' AND payment_count > 0 THEN 'cancelled_with_payments' END AS issue
    FROM balance
)
SELECT invoice_id, user_id, status, amount, paid, outstanding, issue FROM flagged WHERE issue IS NOT NULL
