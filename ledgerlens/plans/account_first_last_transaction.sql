WITH ordered AS (
    SELECT account_id, id, created_at, amount,
           ROW_NUMBER() OVER (PARTITION BY account_id
                              ORDER BY created_at ASC NULLS LAST, id ASC, amount ASC NULLS FIRST, type ASC NULLS FIRST) AS first_rn,
           ROW_NUMBER() OVER (PARTITION BY account_id
                              ORDER BY created_at DESC NULLS FIRST, id DESC, amount DESC NULLS LAST, type DESC NULLS LAST) AS last_rn
    FROM txns
)
SELECT f.account_id, f.id AS first_id, f.created_at AS first_at, f.amount AS first_amount,
       l.id AS last_id, l.created_at AS last_at, l.amount AS last_amount
FROM ordered f JOIN ordered l ON f.account_id IS NOT DISTINCT FROM l.account_id AND l.last_rn = 1
WHERE f.first_rn = 1
