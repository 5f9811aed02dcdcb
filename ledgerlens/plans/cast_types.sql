SELECT id,
       CASE WHEN regexp_full_match(trim(number, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(number, ' ') AS BIGINT) END AS number_int,
       CAST(created_at AS DATE) AS created_date,
       CAST(balance AS VARCHAR) AS balance_text
FROM accounts
