SELECT account_id,
       COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-25 00:00:00') AS n_7d,
       COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-02 00:00:00') AS n_30d,
       COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-03-01 00:00:00') AS n_1m,
       COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2025-04-01 00:00:00') AS n_1y
FROM txns WHERE account_id IS NOT NULL GROUP BY account_id
