SELECT account_id,
       CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DECIMAL(38,2)) AS credits,
       CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DECIMAL(38,2)) AS debits
FROM txns GROUP BY account_id
