WITH activity AS (
    SELECT account_id,
           SUM(amount) FILTER (WHERE type = 'credit') AS credits,
           SUM(amount) FILTER (WHERE type = 'debit') AS debits,
           -- A sum is unknown only if every row is of its type and has no amount.
           BOOL_OR(type IS DISTINCT FROM 'credit' OR amount IS NOT NULL) AS credits_known,
           BOOL_OR(type IS DISTINCT FROM 'debit' OR amount IS NOT NULL) AS debits_known,
           COUNT(*) AS tx_count
    FROM txns
    GROUP BY account_id
), active AS (
    SELECT id AS account_id, name, tx_count,
           CAST(IF(credits_known, COALESCE(credits, 0), NULL) AS DECIMAL(38,2)) AS total_credits,
           CAST(IF(debits_known, COALESCE(debits, 0), NULL) AS DECIMAL(38,2)) AS total_debits
    FROM activity JOIN accounts ON accounts.id = activity.account_id AND accounts.status = 'active'
), highest AS (
    SELECT DISTINCT total_credits - total_debits AS balance
    FROM active
    ORDER BY balance DESC NULLS FIRST
    LIMIT 5
)
SELECT account_id, name, total_credits, total_debits, CAST(balance AS DECIMAL(38,2)) AS balance, tx_count
FROM active JOIN highest ON (total_credits - total_debits) IS NOT DISTINCT FROM balance
ORDER BY balance DESC NULLS FIRST
