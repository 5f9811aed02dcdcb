WITH aged AS (
    SELECT user_id, amount, date_sub('day', created_at, TIMESTAMP '2026-04-01 00:00:00') AS age
    FROM invoices
    WHERE status = 'pending' AND created_at <= TIMESTAMP '2026-04-01 00:00:00'
)
SELECT user_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '90+' END AS age_band,
       COUNT(*) AS invoice_count, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM aged
GROUP BY 1, 2
