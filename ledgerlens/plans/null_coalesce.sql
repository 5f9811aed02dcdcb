SELECT id, COALESCE(name, 'Sin nombre') AS name_or_default, CAST(COALESCE(balance, 0) AS DECIMAL(18,2)) AS balance_or_zero
FROM accounts
