SELECT id, amount, quantity, CAST(amount AS DOUBLE) / CAST(NULLIF(quantity, 0) AS DOUBLE) AS unit_amount FROM txns
