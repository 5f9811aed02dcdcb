SELECT a.name, t.amount, t.created_at FROM accounts a JOIN txns t ON t.account_id = a.id
