WITH monthly AS (
    SELECT date_trunc('month', created_at) AS month, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
    FROM txns GROUP BY date_trunc('month', created_at)
), paired AS (
    SELECT month, total, LAG(total) OVER (ORDER BY month ASC NULLS LAST) AS previous_total FROM monthly
), scaled AS (
    -- percent x 100 as an exact fraction n / d of whole numbers
    SELECT *, CAST((total - previous_total) * 100 AS HUGEINT) * 10000 AS n,
              CAST(previous_total * 100 AS HUGEINT) AS d
    FROM paired
)
SELECT month, total, previous_total,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((abs(n) * 2 + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
                      AS DECIMAL(38,2)) END AS change_pct
FROM scaled
ORDER BY month ASC NULLS LAST
