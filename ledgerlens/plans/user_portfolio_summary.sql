WITH holdings AS (
    SELECT a.user_id, COUNT(*) AS account_count FROM accounts a GROUP BY a.user_id
), activity AS (
    SELECT a.user_id, COUNT(*) AS tx_count,
           SUM(CASE WHEN t.type = 'credit' THEN t.amount ELSE -t.amount END) AS balance
    FROM accounts a JOIN txns t ON t.account_id = a.id GROUP BY a.user_id
)
SELECT u.id AS user_id, u.name, COALESCE(h.account_count, 0) AS account_count, COALESCE(x.tx_count, 0) AS tx_count,
       CAST(COALESCE(x.balance, 0) AS DECIMAL(38,2)) AS balance
FROM users u LEFT JOIN holdings h ON h.user_id = u.id LEFT JOIN activity x ON x.user_id = u.id
