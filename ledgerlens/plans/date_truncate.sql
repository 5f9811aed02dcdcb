SELECT id, created_at, date_trunc('hour', created_at) AS hour, date_trunc('day', created_at) AS day,
       date_trunc('month', created_at) AS month, date_trunc('year', created_at) AS year
FROM txns
