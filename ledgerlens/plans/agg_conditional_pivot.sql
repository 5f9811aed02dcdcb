SELECT account_id,
       CAST(SUM(CASE WHEN type = 'credit' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_credits,
       CAST(SUM(CASE WHEN type = 'debit' THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS total_debits,
       CAST(SUM(CASE WHEN type = 'credit' THEN amount ELSE -amount END) AS DECIMAL(38,2)) AS balance
FROM txns GROUP BY account_id
