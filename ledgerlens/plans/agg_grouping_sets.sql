SELECT CASE GROUPING(account_id, date_trunc('month', created_at))
            WHEN 0 THEN 'account_month' WHEN 1 THEN 'account' ELSE 'all' END AS grouping_level,
       account_id, date_trunc('month', created_at) AS month, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM txns
GROUP BY GROUPING SETS ((account_id, date_trunc('month', created_at)), (account_id), ())
