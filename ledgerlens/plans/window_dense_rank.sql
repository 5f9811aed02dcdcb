WITH totals AS (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total FROM txns GROUP BY customer_id)
SELECT customer_id, total, CAST(DENSE_RANK() OVER (ORDER BY total DESC NULLS FIRST) AS INTEGER) AS dense_rank FROM totals
