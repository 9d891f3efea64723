SELECT * FROM (
  SELECT account_id, registered_text, CASE WHEN regexp_matches(registered_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(registered_text, 1, 10), '%Y-%m-%d') AS DATE) END AS registered_on
  FROM registrations
) r
WHERE registered_on >= DATE '2026-06-13'
