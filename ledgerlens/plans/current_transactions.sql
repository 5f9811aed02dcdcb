WITH kinds AS (
    SELECT id, account_id, customer_id, amount, type, created_at, status, quantity, metadata, COUNT(*) AS n FROM txns GROUP BY ALL
), placed AS (
    SELECT *, COUNT(*) OVER (PARTITION BY id) AS versions, CAST(SUM(n) OVER (PARTITION BY id) AS BIGINT) AS copies,
           ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, account_id DESC NULLS LAST,
               customer_id DESC NULLS LAST, amount DESC NULLS LAST, type DESC NULLS LAST, status DESC NULLS LAST,
               quantity DESC NULLS LAST, metadata DESC NULLS LAST) AS place
    FROM kinds
)
SELECT id, account_id, customer_id, amount, type, created_at, status, quantity, metadata, versions, copies FROM placed WHERE place = 1
