WITH totals AS (
    SELECT c.category, t.customer_id, CAST(SUM(t.amount) AS DECIMAL(38,2)) AS total
    FROM txns t JOIN customers c ON t.account_id = c.id
    GROUP BY c.category, t.customer_id
), ranked AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY category ORDER BY total DESC NULLS FIRST) AS place FROM totals
)
SELECT category, customer_id, total FROM ranked WHERE place <= 3
