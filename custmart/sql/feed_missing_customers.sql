WITH recent AS (
  SELECT account_id, max(CAST(try_strptime(substr(registered_text, 1, 10), '%Y-%m-%d') AS DATE)) AS registered_on
  FROM registrations WHERE regexp_matches(registered_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  GROUP BY account_id
)
SELECT account_id, registered_on,
       CAST(account_id IN (SELECT account_id FROM customer_profiles) AS INT) AS has_profile,
       CAST(account_id IN (SELECT account_id FROM phones) AS INT) AS has_phone
FROM recent
WHERE registered_on >= DATE '2026-06-13'
  AND NOT (account_id IN (SELECT account_id FROM customer_profiles) AND account_id IN (SELECT account_id FROM phones))
