SELECT t.id, t.account_id, t.created_at, t.amount,
       (SELECT COUNT(*) FROM txns b WHERE b.account_id = t.account_id AND b.created_at < t.created_at) AS earlier_count,
       (SELECT CAST(SUM(b.amount) AS DECIMAL(38,2)) FROM txns b
         WHERE b.account_id = t.account_id AND b.created_at < t.created_at) AS earlier_total
FROM txns t
