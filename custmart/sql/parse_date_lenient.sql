SELECT account_id, signup_text, CASE WHEN regexp_full_match(signup_text, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') THEN CAST(try_strptime(substr(signup_text, 1, 10), '%Y-%m-%d') AS DATE) END AS signup_date
FROM customer_profiles
