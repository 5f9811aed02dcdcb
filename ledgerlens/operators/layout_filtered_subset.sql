SELECT * FROM txns WHERE status = 'active'
