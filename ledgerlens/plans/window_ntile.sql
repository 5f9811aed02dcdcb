WITH totals AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_purchases FROM txns GROUP BY customer_id)
SELECT customer_id, total_purchases,
       CAST(NTILE(4) OVER (ORDER BY total_purchases ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS quartile
FROM totals
