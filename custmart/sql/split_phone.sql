SELECT account_id, mobile_phone, CASE WHEN length(mobile_phone) >= 11 THEN substr(mobile_phone, 1, 2) ELSE '' END AS area,
       CASE WHEN length(mobile_phone) >= 11 THEN substr(mobile_phone, 3) ELSE '' END AS number
FROM phones
