SELECT id, created_at, amount, previous_amount, CAST(amount - previous_amount AS DECIMAL(19,2)) AS difference
FROM (
    SELECT id, created_at, amount,
           CAST(LAG(amount, 1, 0) OVER (ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST) AS DECIMAL(18,2)) AS previous_amount
    FROM txns
) lagged
