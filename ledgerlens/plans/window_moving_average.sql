SELECT id, created_at, amount,
       AVG(amount) OVER (ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM txns
