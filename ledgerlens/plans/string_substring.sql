SELECT id, substring(number, 1, 3) AS number_prefix FROM accounts
