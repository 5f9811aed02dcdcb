WITH active AS (
    SELECT DISTINCT account_id, date_trunc('month', created_at) AS month
    FROM txns WHERE account_id IS NOT NULL AND created_at < TIMESTAMP '2026-04-01 00:00:00'
), firsts AS (
    SELECT account_id, MIN(month) AS cohort FROM active GROUP BY account_id
), sizes AS (
    SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort
), months AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS month
), counts AS (
    SELECT cohort, month, COUNT(*) AS n FROM active JOIN firsts USING (account_id) GROUP BY cohort, month
)
SELECT CAST(s.cohort AS TIMESTAMP) AS cohort, CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS months_later, s.cohort_size,
       COALESCE(c.n, 0) AS active_accounts,
       CAST((COALESCE(c.n, 0) * 20000 + s.cohort_size) // (2 * s.cohort_size) / 100.0 AS DECIMAL(5,2)) AS retention_pct
FROM sizes s JOIN months m ON m.month >= s.cohort LEFT JOIN counts c ON c.cohort = s.cohort AND c.month = m.month
