SELECT account_id, MIN(created_at) AS first_transaction, MAX(created_at) AS last_transaction
FROM txns GROUP BY account_id
