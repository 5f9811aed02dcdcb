WITH moves AS (
    SELECT account_id, CAST(created_at AS DATE) AS day,
           SUM(CASE WHEN type = 'credit' THEN COALESCE(amount, 0) ELSE -COALESCE(amount, 0) END) AS net
    FROM txns WHERE account_id IS NOT NULL AND created_at < TIMESTAMP '2026-04-01 00:00:00' GROUP BY ALL
), days AS (
    SELECT a.account_id, CAST(d.day AS DATE) AS day
    FROM (SELECT account_id, date_trunc('month', MIN(day)) AS first FROM moves GROUP BY account_id) a,
         LATERAL (SELECT UNNEST(generate_series(a.first::TIMESTAMP, TIMESTAMP '2026-03-31', INTERVAL 1 DAY)) AS day) d
), ends AS (
    SELECT account_id, day, SUM(COALESCE(net, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance, COALESCE(net, 0) AS net
    FROM days LEFT JOIN moves USING (account_id, day)
)
SELECT account_id, CAST(date_trunc('month', day) AS TIMESTAMP) AS month,
       MIN_BY(balance - net, day) AS opening, MAX_BY(balance, day) AS closing, MIN(balance) AS lowest,
       CAST(SIGN(SUM(balance)) * ((2 * ABS(SUM(balance)) * 100 + COUNT(*))::HUGEINT // (2 * COUNT(*))) / 100 AS DECIMAL(38,2)) AS average
FROM ends GROUP BY account_id, date_trunc('month', day)
