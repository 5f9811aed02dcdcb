SELECT account_id,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0) AS DECIMAL(38,2)) AS total_credits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'debit'), 0) AS DECIMAL(38,2)) AS total_debits,
       CAST(COALESCE(SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END), 0) AS DECIMAL(38,2)) AS balance,
       COUNT(*) AS tx_count
FROM txns WHERE account_id IS NOT NULL GROUP BY account_id
