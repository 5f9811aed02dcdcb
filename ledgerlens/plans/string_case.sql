SELECT id, upper(name) AS name_upper, lower(email) AS email_lower FROM users
