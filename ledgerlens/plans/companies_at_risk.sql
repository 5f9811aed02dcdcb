WITH negatives AS (
    SELECT company_id, COUNT(*) FILTER (WHERE balance < 0) AS negative_accounts
    FROM accounts GROUP BY company_id
), recent AS (
    SELECT a.company_id,
           SUM(t.amount) FILTER (WHERE t.type = 'credit') AS credits,
           SUM(t.amount) FILTER (WHERE t.type = 'debit') AS debits
    FROM txns t JOIN accounts a ON t.account_id = a.id
    WHERE t.created_at >= TIMESTAMP '2026-03-02 00:00:00'
    GROUP BY a.company_id
), combined AS (
    SELECT c.id AS company_id, c.name, c.industry, n.negative_accounts,
           CAST(COALESCE(r.credits, 0) AS DECIMAL(38,2)) AS total_credits,
           CAST(COALESCE(r.debits, 0) AS DECIMAL(38,2)) AS total_debits
    FROM companies c
    JOIN negatives n ON n.company_id = c.id
    LEFT JOIN recent r ON r.company_id = c.id
)
SELECT company_id, name, industry, negative_accounts, total_credits, total_debits,
       CASE WHEN negative_accounts > 0 AND total_debits > 2 * total_credits THEN 'both'
            WHEN negative_accounts > 0 THEN 'negative_balance'
            WHEN total_debits > 2 * total_credits THEN 'high_debits' END AS risk_reason
FROM combined
WHERE negative_accounts > 0 OR total_debits > 2 * total_credits
ORDER BY negative_accounts DESC
