SELECT account_id, id, amount, created_at, type
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY account_id ORDER BY created_at DESC, id DESC, amount DESC NULLS LAST, type DESC NULLS LAST) AS rn
    FROM txns WHERE account_id IS NOT NULL AND created_at IS NOT NULL
) ranked
WHERE rn = 1
