WITH spend AS (
    SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_spend FROM txns GROUP BY customer_id
)
SELECT customer_id, total_spend,
       PERCENT_RANK() OVER (ORDER BY total_spend ASC NULLS LAST) AS percentile,
       CAST(NTILE(100) OVER (ORDER BY total_spend ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS bucket
FROM spend
