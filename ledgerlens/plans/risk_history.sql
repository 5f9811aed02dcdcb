WITH dates AS (
    SELECT UNNEST(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS as_of
), overdue AS (
    SELECT d.as_of, i.user_id, SUM(i.amount) AS total
    FROM dates d JOIN invoices i ON i.status = 'pending' AND i.created_at < d.as_of - INTERVAL 30 DAY
    JOIN users u ON u.id = i.user_id AND (u.created_at IS NULL OR u.created_at < d.as_of)
    GROUP BY d.as_of, i.user_id
), seen AS (
    SELECT d.as_of, a.id, a.company_id, a.balance FROM dates d JOIN accounts a ON a.created_at IS NULL OR a.created_at < d.as_of
), recent AS (
    SELECT d.as_of, t.account_id, SUM(t.amount) FILTER (WHERE t.type = 'credit') AS credits,
           SUM(t.amount) FILTER (WHERE t.type = 'debit') AS debits
    FROM dates d JOIN txns t ON t.created_at < d.as_of AND t.created_at >= d.as_of - INTERVAL 30 DAY GROUP BY ALL
), firms AS (
    SELECT s.as_of, s.company_id, COUNT(*) FILTER (WHERE s.balance < 0) > 0 AS below,
           COALESCE(SUM(r.debits), 0) > 2 * COALESCE(SUM(r.credits), 0) AS heavy
    FROM seen s JOIN companies c ON c.id = s.company_id AND (c.created_at IS NULL OR c.created_at < s.as_of)
    LEFT JOIN recent r ON r.as_of = s.as_of AND r.account_id = s.id GROUP BY s.as_of, s.company_id
)
SELECT d.as_of,
       (SELECT COUNT(*) FROM overdue o WHERE o.as_of = d.as_of) AS overdue_users,
       (SELECT CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) FROM overdue o WHERE o.as_of = d.as_of) AS overdue_total,
       (SELECT COUNT(*) FROM firms f WHERE f.as_of = d.as_of AND (below OR heavy)) AS companies_at_risk,
       (SELECT COUNT(*) FROM firms f WHERE f.as_of = d.as_of AND heavy) AS high_debit_companies,
       (SELECT COUNT(*) FROM seen s WHERE s.as_of = d.as_of AND NOT EXISTS (
           SELECT 1 FROM recent r WHERE r.as_of = d.as_of AND r.account_id = s.id)) AS dormant_accounts
FROM dates d
