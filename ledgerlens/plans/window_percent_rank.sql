WITH totals AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total FROM txns GROUP BY customer_id)
SELECT customer_id, total, PERCENT_RANK() OVER (ORDER BY total ASC NULLS LAST) AS percent_rank FROM totals
