SELECT account_id, mobile_phone,
       CAST(CASE WHEN mobile_phone IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_mobile_phone,
       CAST(CASE WHEN home_phone IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_home_phone
FROM phones
