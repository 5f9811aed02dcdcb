SELECT a.name, t.amount FROM accounts a FULL OUTER JOIN txns t ON t.account_id = a.id
