SELECT id, created_at, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(dayofweek(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour
FROM txns
