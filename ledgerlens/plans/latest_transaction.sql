SELECT account_id, id, amount, created_at, type
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY account_id
        ORDER BY created_at DESC NULLS FIRST, id DESC, amount DESC NULLS LAST, type DESC NULLS LAST) AS rn
    FROM txns
) ranked
WHERE rn = 1
