SELECT account_id, id, created_at, amount,
       CAST(SUM(amount) OVER (PARTITION BY account_id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM txns
