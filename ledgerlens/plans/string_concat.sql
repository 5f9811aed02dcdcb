SELECT id, COALESCE(name, '') || ' ' || COALESCE(number, '') AS label_lenient, name || ' ' || number AS label_strict
FROM accounts
