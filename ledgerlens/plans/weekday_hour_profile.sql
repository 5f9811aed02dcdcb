SELECT CAST(dayofweek(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       COUNT(*) AS tx_count, CAST(SUM(amount) AS DECIMAL(38,2)) AS total
FROM txns GROUP BY 1, 2
