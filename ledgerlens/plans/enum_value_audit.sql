SELECT 'accounts' AS table_name, 'status' AS column_name, status AS value, COUNT(*) AS rows
FROM accounts WHERE status IS NULL OR status NOT IN ('active', 'inactive', 'suspended') GROUP BY status
UNION ALL
SELECT 'txns', 'type', type, COUNT(*) FROM txns WHERE type IS NULL OR type NOT IN ('credit', 'debit') GROUP BY type
UNION ALL
SELECT 'invoices', 'status', status, COUNT(*)
FROM invoices WHERE status IS NULL OR status NOT IN ('paid', 'pending', 'cancelled') GROUP BY status
