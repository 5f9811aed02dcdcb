SELECT id, created_at, amount, LEAD(amount) OVER (ORDER BY created_at ASC NULLS LAST, id ASC NULLS LAST, amount ASC NULLS FIRST) AS next_amount
FROM txns
