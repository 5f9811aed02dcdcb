SELECT a.name, COUNT(t.id) AS tx_count FROM accounts a LEFT JOIN txns t ON t.account_id = a.id GROUP BY a.name
