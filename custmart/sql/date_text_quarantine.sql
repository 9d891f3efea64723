SELECT 'customer_profiles' AS source_table, 'birth_text' AS source_column, account_id, birth_text AS raw_text
FROM customer_profiles WHERE birth_text IS NOT NULL AND (CASE WHEN regexp_full_match(birth_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_text, '%Y-%m-%d') AS DATE) END) IS NULL
UNION ALL
SELECT 'customer_profiles', 'signup_text', account_id, signup_text
FROM customer_profiles WHERE signup_text IS NOT NULL AND (CASE WHEN regexp_full_match(signup_text, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') THEN CAST(try_strptime(substr(signup_text, 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL
UNION ALL
SELECT 'registrations', 'registered_text', account_id, registered_text
FROM registrations WHERE registered_text IS NOT NULL AND (CASE WHEN regexp_matches(registered_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(registered_text, 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL
