SELECT account_id, id, amount, created_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY created_at DESC NULLS FIRST, id DESC NULLS FIRST, amount DESC NULLS LAST) AS INTEGER) AS rn
FROM txns
