WITH links AS (
    SELECT 'accounts.company_id' AS link, 'companies' AS target, company_id AS value, company_id IN (SELECT id FROM companies) AS found FROM accounts
    UNION ALL SELECT 'accounts.user_id' AS link, 'users' AS target, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM accounts
    UNION ALL SELECT 'customers.id' AS link, 'accounts' AS target, id AS value, id IN (SELECT id FROM accounts) AS found FROM customers
    UNION ALL SELECT 'invoices.user_id' AS link, 'users' AS target, user_id AS value, user_id IN (SELECT id FROM users) AS found FROM invoices
    UNION ALL SELECT 'payments.invoice_id' AS link, 'invoices' AS target, invoice_id AS value, invoice_id IN (SELECT id FROM invoices) AS found FROM payments
    UNION ALL SELECT 'txns.account_id' AS link, 'accounts' AS target, account_id AS value, account_id IN (SELECT id FROM accounts) AS found FROM txns
    UNION ALL SELECT 'txns.customer_id' AS link, 'customers' AS target, customer_id AS value, customer_id IN (SELECT id FROM customers) AS found FROM txns
    UNION ALL SELECT 'categories.parent_id' AS link, 'categories' AS target, parent_id AS value, parent_id IN (SELECT id FROM categories) AS found FROM categories
)
SELECT link, target, COUNT(*) AS rows, COUNT(*) FILTER (WHERE value IS NULL) AS null_links,
       COUNT(*) FILTER (WHERE NOT found) AS broken_links, COUNT(DISTINCT value) FILTER (WHERE NOT found) AS missing_ids
FROM links GROUP BY link, target
