SELECT account_id, birth_text, CASE WHEN regexp_full_match(birth_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_text, '%Y-%m-%d') AS DATE) END AS birth_date
FROM customer_profiles
