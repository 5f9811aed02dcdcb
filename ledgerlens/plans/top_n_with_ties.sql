SELECT account_id, id, amount, created_at, CAST(place AS INTEGER) AS place
FROM (
    SELECT account_id, id, amount, created_at,
           DENSE_RANK() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS FIRST) AS place
    FROM txns
) ranked
WHERE place <= 3
