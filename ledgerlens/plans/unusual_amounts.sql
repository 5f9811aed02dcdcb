WITH sums AS (
    SELECT *, COUNT(amount) OVER w AS n, SUM(CAST(amount * 100 AS HUGEINT)) OVER w AS s,
           SUM(CAST(amount * 100 AS HUGEINT) * CAST(amount * 100 AS HUGEINT)) OVER w AS q
    FROM txns WHERE account_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY created_at
                 RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT id, account_id, created_at, amount, n AS baseline_count,
       CASE WHEN n > 0 THEN s / (n * 100.0::DOUBLE) END AS baseline_mean,
       CASE WHEN n > 1 AND n * q > s * s
            THEN (amount * 100 * n - s)::DOUBLE / n / sqrt((n * q - s * s)::DOUBLE / (n * (n - 1.0::DOUBLE))) END AS score
FROM sums
UNION ALL
SELECT id, account_id, created_at, amount, 0, NULL, NULL FROM txns WHERE account_id IS NULL OR created_at IS NULL
