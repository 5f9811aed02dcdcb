SELECT account_id, date_trunc('month', created_at) AS month,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0) AS DECIMAL(38,2)) AS credits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'debit'), 0) AS DECIMAL(38,2)) AS debits,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type IS NULL OR type NOT IN ('credit', 'debit')), 0) AS DECIMAL(38,2)) AS other,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE type = 'debit'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE type IS NULL OR type NOT IN ('credit', 'debit')), 0) AS DECIMAL(38,2)) AS net,
       COUNT(*) AS tx_count
FROM txns GROUP BY 1, 2
