SELECT account_id, id, created_at, amount,
       FIRST_VALUE(amount) OVER w AS first_amount,
       LAST_VALUE(amount) OVER w AS last_amount
FROM txns
WINDOW w AS (PARTITION BY account_id ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
