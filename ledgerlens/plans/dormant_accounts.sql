WITH last_seen AS (SELECT account_id, MAX(created_at) AS last_transaction FROM txns GROUP BY account_id)
SELECT a.id, a.name, l.last_transaction
FROM accounts a LEFT JOIN last_seen l ON l.account_id = a.id
WHERE l.last_transaction < TIMESTAMP '2026-03-02 00:00:00' OR l.last_transaction IS NULL
