WITH delays AS (
    SELECT i.user_id, date_diff('day', CAST(i.created_at AS DATE), CAST(p.created_at AS DATE)) AS days
    FROM payments p JOIN invoices i ON p.invoice_id = i.id
)
SELECT user_id, COUNT(*) AS payment_count, CAST(ROUND(AVG(days), 2) AS DECIMAL(12,2)) AS avg_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM delays GROUP BY user_id
