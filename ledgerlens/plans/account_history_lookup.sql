WITH busiest AS (
    SELECT account_id FROM txns WHERE account_id IS NOT NULL
    GROUP BY account_id ORDER BY COUNT(*) DESC, account_id ASC LIMIT 1
)
SELECT t.* FROM txns t JOIN busiest b ON t.account_id = b.account_id
WHERE t.created_at > TIMESTAMP '2026-01-01 00:00:00'
