SELECT id, trim(email, ' ') AS email_trimmed, CAST(length(email) AS INTEGER) AS email_length,
       CAST(length(trim(email, ' ')) AS INTEGER) AS trimmed_length
FROM users
